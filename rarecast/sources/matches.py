"""The current-matches table: the latest version of each match, merged run after run.

Without a transactional table format, the table is a folder of versions
``v=<n>``. A merge reads the newest complete version, unions the feed, keeps the
greatest ``updated_at`` per match and writes the next version. A version counts
once its write has committed, so a merge that stops halfway changes nothing, and
no merge writes into an existing version. A merge of rows already present, or of
older versions, gives an equal table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.roster import latest_versions

COMMITTED = "_SUCCESS"


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """Versions in the folder, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(table_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path(f"{table_dir}/v=*")) or []
    names = [status.getPath().getName() for status in found]
    return {int(name[2:]): fs.exists(path(f"{table_dir}/{name}/{COMMITTED}")) for name in names if name[2:].isdigit()}


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    return max((v for v, complete in _versions(spark, table_dir).items() if complete), default=None)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = current_version(spark, table_dir)
    return None if v is None else spark.read.parquet(f"{table_dir}/v={v}")


def upsert_matches(spark: SparkSession, feed: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``feed`` into the table at ``table_dir``; latest updated_at wins. Returns the new version."""
    current = read_current(spark, table_dir)
    merged = feed if current is None else current.unionByName(feed.select(*current.columns))
    latest = latest_versions(merged)
    v = max(_versions(spark, table_dir), default=0) + 1
    latest.write.parquet(f"{table_dir}/v={v}")
    return spark.read.parquet(f"{table_dir}/v={v}")
