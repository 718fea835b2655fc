"""Small streams: alerts, sessions and touches, with late rows and a second run."""

from __future__ import annotations

import datetime as dt

from rarecast.streaming import activity, alerts
from rarecast.streaming import frames as frame_stream

START = dt.datetime(2026, 3, 1)
FRAME = "frame_id bigint, match_id int, event_id int, frame_ts timestamp_ntz, arrived_at timestamp_ntz, ball_pos_y double, ball_vel_x double, ball_vel_y double, ball_vel_z double"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def land(spark, folder: str, rows: list[tuple]) -> None:
    """Frames as (frame_id, seconds, seconds until arrival, ball_pos_y)."""
    frames = [(i, 1, 1, at(t), at(t + late), y, 3.0, 0.0, None if i == 5 else 4.0) for i, t, late, y in rows]
    spark.createDataFrame(frames, FRAME).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_wait_for_late_frames_and_come_once(spark, tmp_path):
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    run = lambda: alerts.pressure_alerts(spark, landing, out, checkpoint)
    found = lambda **options: sorted((r.attacking_team, r.started_at, r.alert_at) for r in alerts.read_alerts(spark, out, **options).collect())
    land(spark, landing, [(1, 0, 1, 5.0), (2, 4, 1, 5.0), (3, 8, 1, 5.0), (4, 12, 1, 5.0), (5, 16, 1, -5.0), (6, 17, 1, 0.0), (7, 18, 1, -5.0)])
    run()
    assert found() == [] and found(ended=True) == [("A", at(0), at(8))]
    # A frame between the first two, 30 seconds late, shows that the ball had left the half; one is too late.
    land(spark, landing, [(8, 2, 30, -1.0), (9, 10, 61, -1.0), (3, 8, 1, 5.0), (10, 22, 52, -5.0), (11, 24, 60, -5.0)])
    run()
    assert found() == [("A", at(4), at(12))]
    land(spark, landing, [(12, 200, 1, float("nan"))])
    run()
    run()
    assert found() == found(ended=True) == [("A", at(4), at(12)), ("B", at(18), at(24))]
    assert [r.frame_id for r in spark.read.parquet(f"{out}/late").collect()] == [9]


def test_a_late_frame_joins_two_sessions(spark, tmp_path):
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    seats = spark.createDataFrame([(1, "ann"), (1, "ann"), (1, "bob"), (2, "cy")], "match_id int, player_key string")
    day = 24 * 3600
    found = lambda: {(r.player_key, r.session_start, r.session_end, r.matches, r.frames) for r in activity.read_player_sessions(spark, out, seats).collect()}
    land(spark, landing, [(1, 0, 1, 0.0), (2, 7 * day, 1, 0.0), (3, 14 * day + 1, 1, 0.0), (3, 14 * day + 1, 1, 0.0)])
    activity.match_days(spark, landing, out, checkpoint)
    assert found() == {(p, *rest) for p in ("ann", "bob") for rest in ((at(0), at(7 * day), 1, 2), (at(14 * day + 1), at(14 * day + 1), 1, 1))}
    land(spark, landing, [(4, 8 * day, 20 * day, 0.0)])
    activity.match_days(spark, landing, out, checkpoint)
    assert found() == {(p, at(0), at(14 * day + 1), 1, 4) for p in ("ann", "bob")}


def test_touches_find_frames_that_come_later(spark, tmp_path):
    frames, touches, out, checkpoint = (f"{tmp_path}/{name}" for name in ("frames", "touches", "out", "checkpoint"))
    run = lambda: activity.touch_speeds(spark, touches, frames, out, checkpoint)
    found = lambda: {r.touch_id: tuple(r[4:]) for r in activity.read_touch_speeds(spark, out).collect()}
    rows = [(1, 1, 1, 0, at(10)), (1, 1, 1, 0, at(10)), (2, 1, 1, 3, at(20)), (3, 1, 2, 3, at(10))]
    spark.createDataFrame(rows, "touch_id int, match_id int, event_id int, slot int, touched_at timestamp_ntz").write.parquet(touches)
    land(spark, frames, [(1, 4.9, 0, 0.0), (2, 10, 0, 0.0), (5, 15, 0, 0.0)])
    run()
    assert found() == {1: (2, 5, 5.0, None, None), 2: (5, None, None, None, None), 3: (None,) * 5}
    land(spark, frames, [(3, 10, 9, 0.0), (4, 12, 9, 0.0), (6, 12, 9, 0.0)])
    run()
    assert found() == {1: (3, 6, 5.0, 5.0, 0.0), 2: (5, None, None, None, None), 3: (None,) * 5}


def test_streams_split_the_code_for_wide_rows(spark, tmp_path):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(limit)
    land(spark, f"{tmp_path}/landing", [(1, 0, 1, 0.0), (2, 1, 1, 0.0)])
    stream = frame_stream.frame_stream(spark, f"{tmp_path}/landing")
    writer = stream.writeStream.foreachBatch(lambda batch, _: seen.append((int(batch.sparkSession.conf.get(limit)), batch.count())))
    frame_stream.start(writer, f"{tmp_path}/checkpoint").awaitTermination()
    assert seen == [(frame_stream.METHOD_BYTES, 2)] and spark.conf.get(limit) == before


def test_an_alert_is_raised_once_if_no_frame_waits_at_the_end(spark, tmp_path):
    out = str(tmp_path)
    frames = [(1, 1, at(2 * i), i, "A", None, None) for i in range(4)]
    waiting = spark.createDataFrame(frames, "match_id long, event_id long, frame_ts timestamp_ntz, frame_id long, side string, " + alerts.OPEN)
    raised = alerts.follow_spells(waiting)[0]
    for epoch, (found, left) in enumerate([(raised.limit(0), waiting), (raised, waiting.limit(0))]):
        found.write.parquet(f"{out}/alerts/epoch={epoch}")
        left.write.parquet(f"{out}/waiting/epoch={epoch}")
        spark.createDataFrame([(START,)], "clock timestamp_ntz").write.parquet(f"{out}/clock/epoch={epoch}")
    assert alerts.read_alerts(spark, out, ended=True).count() == 1
