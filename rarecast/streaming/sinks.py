"""Restart-safe outputs for streaming queries.

Appending queries use Spark's file sink, whose commit log makes each
micro-batch land exactly once. Aggregating queries emit the changed (update
mode) or all (complete mode) result rows per micro-batch through
``foreachBatch``; each batch overwrites its own ``epoch=<id>`` folder, so a
batch replayed after a failure replaces its earlier attempt instead of
adding to it. Readers take the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/epoch=<id>`` (overwrite)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """Every batch's rows, with the ``epoch`` they were written in."""
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key across the epoch folders of an update-mode sink."""
    df = read_epochs(spark, path)
    values = [c for c in df.columns if c not in set(keys) | {"epoch"}]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest epoch folder of a complete-mode sink."""
    df = read_epochs(spark, path)
    top = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == F.lit(top)).drop("epoch")


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def compact(spark: SparkSession, path: str, keys: Sequence[str], out_path: str) -> DataFrame:
    """Write the newest row of each key across an update-mode sink's epoch folders as one table.

    Readers can then read ``out_path`` instead of merging every epoch; the
    epoch folders are left as they are for the caller to retire.
    """
    latest_per_key(spark, path, keys).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
