"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the input tables, and returns
documents with the same columns; the last returns the packed pieces.  ``run``
stores every step's result, so that a lost executor costs one step at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import language, mixing, packing, secrets, simhash, small_batches
from tickvault.llm.queries import table, tokenizer_definition
from tickvault.session import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a letter go."""
    small_batches(spark)
    model = language.fit(docs)
    found = docs.withColumn("lang", language.predict(F.col("text"), model)["lang"])
    return found.where(F.col("lang") != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    small_batches(spark)
    return simhash.drop_near_duplicates(docs, width=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    found = secrets.find_secrets(docs)
    text = secrets.redact(F.col("row.text"), F.col("spans"))
    return with_length(found.select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source gets its share of words."""
    return with_length(mixing.repeated(mixing.mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096; each piece carries its token ids.

    The ids travel with the pieces because mixing repeats documents, so their ids
    don't tell rows apart.  A text has at most one token a byte, which bounds the
    pieces and with them the ids that a task holds.
    """
    small_batches(spark)
    n, octets = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return packing.pack(packing.token_pieces(docs, tokenizer_definition(), with_ids=True), n + octets // 4096)


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
