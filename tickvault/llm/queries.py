"""The corpus operators applied to the tables of one folder.

Each function takes a Spark session and a folder that holds
``documents.parquet``, ``embeddings.parquet`` and ``pages.parquet``, runs one
operator over the whole table and returns its result as plain columns.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (
    html_text,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    phrases,
    repeats,
    secrets,
    simhash,
    small_batches,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder; its texts will reach Python workers in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def hex64(value: Column) -> Column:
    """A long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    pages = table(spark, root, "pages")
    return pages.select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    Only two thirds of the documents, by a checksum of their ids, are used to fit
    the model; ``held_out`` marks the others, on which accuracy can be measured.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, as ``kind:start:end`` by start."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "row.doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        of_kind("random").alias("n_random"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    return repeats.repeated_passages(table(spark, root, "documents"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The word tokenizer's JSON from ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    docs = table(spark, root, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_definition()), docs.count())


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    docs = table(spark, root, "documents")
    return docs.select("doc_id", licenses.scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mixing.mix(table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two and three words of every language."""
    return phrases.collocations(table(spark, root, "documents"))
