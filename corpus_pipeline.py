"""Clean a corpus step by step: known language, no copies, no near copies, no personal data, packed for training.

Each stage gets the documents that the one before it kept and decides on all of
them.  ``run`` applies the stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import exact_dedup, language_id, packing, personal_data, shingle_join
from cabflow.llm.common import discard, saved, text_chunks


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those without letters, and fill in the language where it is missing.

    Where no document has a language to learn from, those with letters stay as they are.
    """
    shared = spark.sparkContext.broadcast(language_id.train(docs))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows = batch.slice(lo, 1000)
                texts = rows.column(text).to_pylist()
                names = [name for _, part in text_chunks(texts) for name in shared.value.predict(part)[0]]
                columns = rows.columns
                if shared.value.languages:
                    known = [name != language_id.UNKNOWN for name in names]
                    columns[lang] = pa.array([a if a is not None else b for a, b in zip(columns[lang].to_pylist(), names, strict=True)], pa.string())
                else:
                    known = [language_id.LETTER.search(t or "") is not None for t in texts]
                yield pa.RecordBatch.from_arrays(columns, schema=rows.schema).filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; a row that repeats another in id and text goes too."""
    return exact_dedup.distinct_rows(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Ids may be used for several texts, so rows are told apart by a hash of id and
    text.  Where a second hash shows that two rows share the first, both stay.
    """
    row, check = F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))
    found = shingle_join.near_duplicates(docs.select(row.alias("row"), "text"), id_col="row")
    linked = saved(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("row"), "component_id").distinct())
    members = linked.unionByName(linked.select(F.col("component_id").alias("row"), "component_id").distinct())
    ranked = docs.select(row.alias("row"), check.alias("check"), "doc_id").join(members, "row")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    single = ranked.groupBy("row").agg(F.min("check").alias("low"), F.max("check").alias("high")).filter("low = high")
    dropped = single.select("row").join(first.select("first.row"), "row", "left_anti")
    return docs.join(dropped, row == dropped["row"], "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs, personal_data.train(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the pieces of the documents with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages, each to the saved result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, saved(stage(spark, docs, sf_dir))
        discard(before)
    return docs
