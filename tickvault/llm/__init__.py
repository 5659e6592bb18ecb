"""Operations that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder, and ``corpus_pipeline`` chains five of them.
"""

from pyspark.sql import SparkSession


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Hand texts to Python workers a few hundred at a time, which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
