"""Per-epoch stream outputs: newest row per key, and compaction into one table."""

from __future__ import annotations

import os
import tempfile

from rarecast.streaming import sinks


def test_latest_per_key_and_compact(spark):
    base = tempfile.mkdtemp(prefix="rarecast-sink-")
    path = os.path.join(base, "out")
    write = sinks.epoch_writer(path)
    write(spark.createDataFrame([(1, 5), (2, 7)], "bin int, frames long"), 0)
    write(spark.createDataFrame([(1, 9)], "bin int, frames long"), 1)
    # A replayed batch overwrites its own folder instead of adding rows.
    write(spark.createDataFrame([(1, 9)], "bin int, frames long"), 1)
    latest = {r["bin"]: r["frames"] for r in sinks.latest_per_key(spark, path, ["bin"]).collect()}
    assert latest == {1: 9, 2: 7}
    compacted = sinks.compact(spark, path, ["bin"], os.path.join(base, "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == [(1, 9), (2, 7)]
