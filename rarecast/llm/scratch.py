"""Intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rarecast.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
