"""Corpus operators against plain versions of what they compute, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cabflow.llm import (
    bpe, common, embedding_join, exact_dedup, language_id, main_text, packing, personal_data, quality, shingle_join, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, score double"
PROSE = " ".join(f"word{i % 37}x{i}" for i in range(120))
# Made-up texts: copies, near copies, odd white space, personal data, special tokens, a very long one.
TEXTS = {
    1: PROSE, 2: PROSE + " end", 3: PROSE.upper(), 4: "  " + PROSE.replace(" ", "\n"), 5: None, 6: "", 7: " \n\t", 8: "one two",
    9: "ONE  two", 10: "mail bo.b@host.example.org or +1 (499) 555-6503, card 4111 1111 1111 1111 at 10.0.0.255.",
    11: "it's   <|endoftext|> naïve  déjà vu 123   x", 12: "äöü ß " * 20_000, 13: "a", 14: "4111111111111111 bo.b",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", 0.0) for i, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(ids, links) -> dict:
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_duplicates_equal_brute_force(docs, nothing):
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lowest = components(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), lowest[i]) for i, s in sets.items()}
    assert shingle_join.near_duplicates(nothing).isEmpty()


def test_a_line_in_every_text_is_sent_once_a_block(spark):
    """Made-up texts with one footer: groups equal brute force, and a bucket gets the footer's shingles once from each task."""
    rng = random.Random(4)
    footer = " ".join(f"footer{i}" for i in range(30))
    bodies = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 120))] for _ in range(60)]
    bodies += [[*b[:-1], "changed"] for b in bodies[:40]] + bodies[:10]
    texts = [" ".join([*b, footer]) for b in bodies]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    lowest = components(range(len(sets)), [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(table).collect()}
    assert found == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}
    alike = spark.createDataFrame([(i, footer) for i in range(90)], "doc_id bigint, text string").repartition(3)
    sent = alike.mapInArrow(shingle_join._blocks(4), shingle_join._BLOCK_SCHEMA).filter("low is not null")
    assert sent.selectExpr("sum(octet_length(low)) / 4").first()[0] == 3 * 26


def test_near_copies_leave_by_row_where_ids_are_reused(spark):
    other = " ".join(f"other{i}" for i in range(120))
    rows = [(1, PROSE), (2, PROSE + " end"), (2, other), (3, other + " end"), (4, "one"), (4, "two"), (5, PROSE + " a"), (5, PROSE + " b"), (None, "three")]
    table = spark.createDataFrame([(i, t, "xx", 0.0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.distinct_contents(spark, table, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, PROSE), (2, other), (4, "one"), (4, "two"), (None, "three")}


def test_exact_groups_equal_brute_force(docs, nothing):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_groups(docs, capacity=2).collect()} == expected
    assert exact_dedup.exact_groups(nothing).isEmpty()
    repeated = exact_dedup.exact_groups(docs.unionByName(docs))
    assert repeated.filter("kept").count() == len(groups)


def test_distinct_rows_keep_whole_rows(docs, nothing):
    found = exact_dedup.distinct_rows(docs.unionByName(docs).withColumn("row", F.array("doc_id")), capacity=2)
    kept = exact_dedup.exact_groups(docs).filter("kept").select("doc_id").collect()
    assert sorted(map(tuple, found.collect())) == sorted((i, TEXTS[i], "xx", 0.0, [i]) for (i,) in kept)
    assert exact_dedup.distinct_rows(nothing).isEmpty()


def test_buckets_beyond_the_directory_are_divided_by_the_next_bits(spark):
    hashes = spark.range(40_000).select(F.xxhash64("id").alias("hash")).unionByName(spark.range(50).select(F.lit(7).cast("bigint").alias("hash")))
    owned = exact_dedup._owned(hashes, 100, most_bits=2).groupBy("bucket", "hash").count().collect()
    sizes = defaultdict(int)
    for r in owned:
        sizes[r.bucket] += r["count"] if r.hash != 7 else 0
    assert len(owned) == 40_001 and sum(r["count"] for r in owned) == 40_050  # no hash in two buckets, none lost
    assert len(sizes) > 400 and max(sizes.values()) <= 130


def test_directory_splits_only_overfull_buckets():
    directory = exact_dedup.build_directory({0: 9, 1: 9, 12: 1}, 4, 10)
    assert directory[0] != directory[1] and len(set(directory[8:])) == 1


def test_byte_pairs_equal_the_library(docs, nothing):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for row in bpe.round_trips(docs, vocabulary("byte_bpe_50k.json")).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(text.encode()).hexdigest())
    assert bpe.round_trips(nothing, vocabulary("byte_bpe_50k.json")).isEmpty()


def test_packing_places_every_token_once(docs, nothing):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in TEXTS.items():
        ids = [t for _, part in sorted(pieces[i]) for t in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
        assert ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(nothing, vocabulary("word_bpe_49k.json")).isEmpty()


def test_fill_finds_the_closest_sum():
    assert sum(n * c for n, c in packing.fill({5: 3, 4: 1}, 12).items()) == 10
    assert sum(n * c for n, c in packing.fill({7: 2, 3: 5}, 13).items()) == 13


def test_pattern_spans_and_repeats(docs, nothing):
    text = TEXTS[10]
    spans = {personal_data.KINDS[k]: text[s:e] for k, s, e in personal_data.pattern_spans(text)}
    assert spans == {"email": "bo.b@host.example.org", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (499) 555-6503"}
    field = personal_data.train(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert found[14].n_card == 1 and found[5].spans == "" and len(found) == len(TEXTS)
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, field).collect()}
    assert redacted[10].startswith("mail [EMAIL] or [PHONE], card [CARD] at [IP]") and redacted[5] is None and redacted[1] == PROSE
    assert personal_data.find_personal_data(nothing, personal_data.train(nothing)).isEmpty()


def test_repeats_of_personal_data_are_found_in_other_forms():
    # Made-up people and numbers.
    sample = [f"Call +1 ({200 + i}) 555-{5000 + i} or write to some.one{i}@host.example.org, order {i} of 2024" for i in range(60)]
    sample += [f"Part {300 + i}-556-{7000 + i}, lot {4000000000 + i}, shelf {400 + i} 557 {8000 + i}." for i in range(60)]
    field = personal_data.fit(sample)

    def added(text: str) -> list[str]:
        return [text[s:e] for _, s, e in personal_data.find([text], field)[0][1]]

    phone = "Call +1 (286) 555-5136."
    for repeat in ("286-555-5136", "(286) 555-5136", "286 555 5136", "2865555136"):
        assert added(f"{phone} {'More words. ' * 50} Again: {repeat}, room 12 of 340.") == [repeat]
    assert added(f"{phone} Order 286-555-5137 of 12.") == []
    for times in (1, 10, 40):
        said = "Then jane.doe said so. " * times
        assert added("Mail jane.doe@host.example.org. " + said) == added(said + "Mail jane.doe@host.example.org.") == ["jane.doe"] * times
    assert added("Mail support@host.example.org. " + "Our support is open. " * 10) == []


def test_language_network_learns_and_rejects_texts_without_letters(spark, docs, nothing):
    rng = np.random.default_rng(0)
    words = {"aa": ["the", "thing", "with"], "bb": ["der", "sch", "ung"]}  # made-up languages
    rows = [(i, " ".join(rng.choice(words[lang], 40)), lang, 0.0) for i, lang in enumerate(["aa", "bb"] * 60)]
    network = language_id.train(spark.createDataFrame(rows, SCHEMA))
    assert network.predict(["thing with the thing", "schung der sch ung", "12 34", ""])[0] == ["aa", "bb", "und", "und"]
    found = language_id.identify(docs, network, ["doc_id"], "doc_id bigint").collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {5, 6, 7}
    assert language_id.train(nothing).predict(["text"]) == (["und"], [0.0])


def test_documents_without_language_labels_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").collect()
    assert {r.doc_id for r in kept} == TEXTS.keys() - {5, 6, 7}


def test_toxic_stems_are_learned(docs, nothing):
    clean = [f"plain words number {i} here" for i in range(60)]
    toxic = [f"plain words you grumblo{i} here" for i in range(60)]  # a made-up insult in many forms
    model = toxicity.fit([toxicity.text_ngrams(t) for t in clean + toxic], np.repeat([0, 1], 60))
    assert model.score("such a grumblofant indeed") > 0.7 > 0.5 > model.score("such a fine day") and 0 <= model.score("") <= 1
    assert toxicity.score_texts(docs, model, ["doc_id"], "doc_id bigint", 0.7).count() == len(TEXTS)
    assert toxicity.train(nothing, nothing.selectExpr("doc_id", "1 toxic")).score("x") < 0.01


def test_ngrams_lie_inside_words():
    """Each n-gram of a marked word counts once, whatever stands around the word."""
    words = ["a", "grumblo", "naïve", "中文"]
    alone = [set(toxicity.text_ngrams(w).tolist()) for w in words]
    assert [len(g) for g in alone] == [1, 7 + 6 + 5, 5 + 4 + 3, 2 + 1]
    together = toxicity.text_ngrams("  A grumblo\n NAÏVE 中文 grumblo ").tolist()
    assert set(together) == set().union(*alone) and len(together) == len(set(together))
    assert not len(toxicity.text_ngrams(" \n"))


def test_quality_is_learned_without_bad_examples(spark, docs):
    rng = np.random.default_rng(1)
    good = lambda: " ".join(rng.choice(["plain", "prose", "with", "words."], 60))
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "NOW!!"], 60))
    model = quality.fit(quality.features([good() for _ in range(200)]), quality.features([good() if i % 3 else bad() for i in range(600)]))
    assert abs(model.prior - 2 / 3) < 0.15
    assert model.scores([good()])[0] > 0.5 > model.scores([bad()])[0]
    assert quality.score_texts(docs, model, ["doc_id"], "doc_id bigint").filter("score between 0 and 1").count() == len(TEXTS)
    texts = [good() if i % 3 else bad() for i in range(300)]
    table = spark.createDataFrame([(i, t, "xx", 0.0) for i, t in enumerate(texts)], SCHEMA).unionByName(docs)
    learned = quality.train(table, table.filter("doc_id % 3 = 1 and doc_id > 20"))
    assert learned.scores([good()])[0] > learned.scores([bad()])[0]
    assert quality.train(docs.limit(0), docs).scores(["any text"]).tolist() == [0.5]


def test_main_text_leaves_out_what_surrounds_it():
    inside = ["Title &amp; more", "First  paragraph\nwith <b>bold</b> text.", "Second one, &eacute;t&eacute;."]
    page = (
        "<html><head><title>x</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Menu</a></ul></nav>"
        "<div class='cookie-notice'><p>We use cookies to make this page better for you.</p></div>"
        f"<article><h1>{inside[0]}</h1><p>{inside[1]}<p>{inside[2]}</p><script>var a = '<p>no</p>';</script>"
        "<section class='comments'><p>I do not agree with this article at all.</p></section></article>"
        "<form><p>Subscribe</p></form><footer>&copy; someone</footer></body></html>"
    )
    weight = main_text.fit([page] * 5)
    assert main_text.extract(page, weight) == "Title & more\nFirst paragraph with bold text.\nSecond one, été."
    assert main_text.extract(None, weight) == main_text.extract("", weight) == ""


@pytest.mark.parametrize(
    "before",
    [
        "<head><title>x</title><meta name='a'><body>",  # no </head>
        "<head><title>x<body>",
        "<head><script>for (i = 0; i<n; i++) {} // don't</script></head><body>",
        "<head><noscript><style>p{}</style><body>",
        "<body><noscript><script>i<n; don't</script></noscript>",
        "<body><form action='/find'>Find <input name='q'>",
        "<body><div><form>Find <input name='q'></div>",
        "<body><div><button>Send</div>",
        "<body><div><select><option>One<option>Two</div>",
        "<body><div><iframe src='/x'></div>",
        "<body><textarea>",
        "<body><form><p>Find</p><form><p>Find</p></form>",
    ],
)
def test_main_text_survives_elements_left_open(before):
    """Made-up pages with broken markup before their article."""
    page = f"<html>{before}<article><h1>It's a title</h1><p>The first paragraph isn't lost.</p></article></body></html>"
    assert main_text.extract(page, main_text.fit([])) == "It's a title\nThe first paragraph isn't lost."


def test_minimum_cut_keeps_a_weak_block_between_strong_ones():
    chain = {(0, 1): 1.0, (1, 2): 1.0}
    assert main_text.minimum_cut(np.array([5.0, -0.5, 5.0]), chain).tolist() == [True, True, True]
    assert main_text.minimum_cut(np.array([0.5, -0.6, 0.3]), chain).tolist() == [True, True, True]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [*base, *(base[:20] + rng.normal(scale=0.12, size=(20, 16))), base[0], base[0] * 2]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    vectors = [[float(x) for x in r] for r in rows] + odd
    unit = np.array([v for v in vectors[: len(rows)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if unit[a] @ unit[b] >= 0.95]
    lowest = components(range(len(vectors)), links)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    for r in embedding_join.near_duplicates(table).collect():
        assert r.n_links == sum(r.vec_id in pair for pair in links)
        assert (r.component_id, r.kept) == (lowest[r.vec_id], lowest[r.vec_id] == r.vec_id)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (60, 50)]
    found = common.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.id: r.component_id for r in found.collect()} == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 40}


def test_large_directories_are_built_quickly():
    begun = time.perf_counter()
    directory = exact_dedup.build_directory(dict.fromkeys(range(1 << 20), 1), 20, 16)
    assert len(set(directory.tolist())) == 1 << 16 and time.perf_counter() - begun < 2


def test_letters_that_turn_into_two_are_encoded_as_the_library_does():
    library, encode = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), packing.encoder(vocabulary("word_bpe_49k.json"))
    for text in ("DENİZLİ,", "İ.", "DENİZLİ, Straße! été? (ok)"):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_numerals_are_no_letters(spark):
    assert not language_id.LETTER.search("½ ² ① Ⅷ _ 12") and language_id.LETTER.search("ß")


@pytest.mark.parametrize("tag", ["<p title=it's>", '<p data-a="x"">', "<p title = 'a > b'>", "<p a=>"])
def test_stray_quotes_in_tags_lose_no_text(tag):
    page = f"<body><article>{tag}It's the first paragraph.</p><p>The second isn't lost.</p></article></body>"
    assert main_text.extract(page, main_text.fit([])) == "It's the first paragraph.\nThe second isn't lost."


def test_broken_tags_and_many_addresses_take_linear_time():
    begun = time.perf_counter()
    for broken in ("<a ", "<! ", '<a b="'):
        main_text.extract("<p>Some text.</p>" + broken * 300_000, main_text.fit([]))
    assert time.perf_counter() - begun < 5
    field = personal_data.fit(["Write to some.one@host.example.org"])  # made up
    begun = time.perf_counter()
    spans, _ = personal_data.find([" ".join(f"bob{i}@host.example.org" for i in range(60_000))], field)[0]
    assert len(spans) == 60_000 and time.perf_counter() - begun < 20


def test_window_filling_equals_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        counts = {rng.randrange(1, 12): rng.randrange(1, 4) for _ in range(rng.randrange(6))}
        capacity = rng.randrange(1, 40)
        pieces = [n for n, c in counts.items() for _ in range(c)]
        best = max(sum(part) for k in range(len(pieces) + 1) for part in combinations(pieces, k) if sum(part) <= capacity) if len(pieces) < 12 else None
        taken = packing.fill(counts, capacity)
        assert all(taken[n] <= counts[n] for n in taken)
        assert best is None or sum(n * c for n, c in taken.items()) == best


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(9)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        odds = rng.normal(size=n)
        edges = {(i, j): float(rng.random()) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(labels) -> float:
            apart = sum(c for (i, j), c in edges.items() if labels[i] != labels[j])
            return apart + sum(abs(o) for o, label in zip(odds, labels, strict=True) if label != (o > 0))

        least = min(cost(labels) for labels in product([False, True], repeat=n))
        assert abs(cost(main_text.minimum_cut(odds, edges)) - least) < 1e-6


def test_pipeline_from_end_to_end(spark, tmp_path):
    """Made-up documents: copies, near copies, one without letters, personal data, a column that no stage knows."""
    other = " ".join(f"other{i}" for i in range(150))
    texts = [PROSE, PROSE, PROSE + " end", "12 34", None, other, f"{other.upper()} bo.b@host.example.org", "A short text of its own."]
    rows = [(i, t, None if i == 7 else "xx", "web", 0, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _row bigint")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.saved(stage(spark, docs, str(tmp_path)))
        assert docs.columns == table.columns
    assert {(r.doc_id, r.lang, r._row) for r in docs.collect()} == {(0, "xx", 0), (5, "xx", 5), (7, "xx", 7)}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 5, 7} and sum(r.length for r in packed) == sum({r.doc_id: r.doc_tokens for r in packed}.values())


def test_latin_words_are_encoded_without_the_general_library():
    encode = packing.WordEncoder(vocabulary("word_bpe_49k.json"))
    library, encode.tokenizer = encode.tokenizer, None
    for text in ("Nothing new; it'LL do.", "Äpfel, ÇA VA?! 12½ km²", "a\nb's--c"):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
