"""Corpus jobs over a folder of tables: each takes ``(spark, source_dir)`` and returns one row for each row it judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (
    bpe,
    centroids,
    embedding_join,
    exact_dedup,
    infill,
    language_id,
    main_text,
    packing,
    quality,
    shingle_join,
    toxicity,
    whole_packing,
)
from cabflow.llm import personal_data as person
from cabflow.llm.common import crc_slot


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(modulus: int, slot: int):
    return F.coalesce(crc_slot("doc_id", modulus) == slot, F.lit(False)).alias("held_out")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), bpe.default_vocabulary("word_bpe_49k.json"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, source_dir, "documents")
    network = language_id.train(docs.filter(crc_slot("doc_id", 4) != 2))
    return language_id.identify(docs, network, ["doc_id", _held_out(4, 2)], "doc_id bigint, held_out boolean")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trips(_table(spark, source_dir, "documents"), bpe.default_vocabulary("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from trusted good ones and unlabelled web text."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = quality.train(docs, labels.filter((F.col("quality") == 1) & (crc_slot("doc_id", 3) != 1)))
    return quality.score_texts(docs, model, ["doc_id", _held_out(3, 1)], "doc_id bigint, held_out boolean")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicates(_table(spark, source_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.exact_groups(_table(spark, source_dir, "documents"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.filter(crc_slot("doc_id", 3) != 1))
    return toxicity.score_texts(docs, model, ["doc_id", _held_out(3, 1)], "doc_id bigint, held_out boolean", threshold=0.7)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = _table(spark, source_dir, "documents")
    return person.find_personal_data(docs, person.train(docs))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source_dir, "pages")
    return main_text.extract_pages(pages, main_text.train(pages))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many vectors each vector nearly equals, and the group it belongs to."""
    return embedding_join.near_duplicates(_table(spark, source_dir, "embeddings"))


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of it and of the text restored from it."""
    rows = infill.with_restored(infill.fill_in_middle(_table(spark, source_dir, "documents")))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding and how far its members lie from their centroid."""
    return centroids.with_cluster_figures(*centroids.cluster_vectors(_table(spark, source_dir, "embeddings")))


def pack_whole_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 1,024 tokens, cut only if it is longer."""
    return whole_packing.pack_whole(_table(spark, source_dir, "documents"), bpe.default_vocabulary("byte_bpe_50k.json"))
