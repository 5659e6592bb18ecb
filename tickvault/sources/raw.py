"""Scans of the landing zone.

A landing zone is one root folder holding one Parquet table per raw relation
(``<root>/<name>.parquet``).  Reads always apply the fixed schema, so a table
written by another tool with extra columns still reads the same, and a table
that has never been landed reads as an empty, typed DataFrame: a fresh store
can run every model before all three feeds exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tickvault.schemas import API_RESPONSES, ENVELOPE, RUN_RESPONSES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the landing-zone root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def versions_path(root: str, name: str) -> str:
    """Folder of the versions of a table that is replaced whole."""
    return f"{root.rstrip('/')}/{name}.versions"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own type."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    fs, hadoop_path = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of a table's data files; none if it was never written."""
    fs, hadoop_path = file_system(spark, path)
    found = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(s.getPath().toString() for s in found if s.getPath().getName()[0] not in "._")


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All versions of a table, oldest first, unfinished ones included."""
    return listed(spark, versions_path(root, name))


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table ``name`` is read from: its newest finished version, if it has any."""
    folder = versions_path(root, name)
    for version in reversed(versions(spark, root, name)):
        if exists(spark, f"{folder}/{version}/_SUCCESS"):
            return f"{folder}/{version}"
    return table_path(root, name)


def read_table(spark: SparkSession, root: str, name: str, schema=ENVELOPE) -> DataFrame:
    """Read one stored table with its fixed schema; empty when never written."""
    try:
        return spark.read.schema(schema).parquet(current_path(spark, root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class RawStore:
    """The raw tables and fetched responses under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def envelope(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, ENVELOPE)

    @property
    def coins_list_raw(self) -> DataFrame:
        return self.envelope("coins_list_raw")

    @property
    def market_data_raw(self) -> DataFrame:
        return self.envelope("market_data_raw")

    @property
    def historical_prices_raw(self) -> DataFrame:
        return self.envelope("historical_prices_raw")

    @property
    def api_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "api_responses", API_RESPONSES)

    @property
    def run_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "run_responses", RUN_RESPONSES)
