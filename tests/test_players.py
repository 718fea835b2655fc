"""Survival of play, ratings, passing, tracks and daily summaries against independent computations."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from rarecast.operators import daily_summaries, passing, ratings, survival, tracks
from rarecast.plans import players
from rarecast.sources import frames as frame_source


def key_of(handle: str) -> str:
    return unicodedata.normalize("NFC", handle.strip()).lower()


# ---------------------------------------------------------------- survival

def test_survival_by_hand(spark):
    lives = [("a", 10.0, True), ("a", 20.0, False), ("a", 30.0, True), (None, 5.5, True), (None, 5.5, False), ("b", 3.0, False), ("a", None, True)]
    found = survival.product_limit(spark.createDataFrame(lives, "kind string, seconds double, ended boolean"), "kind").collect()
    assert {(r.kind, r.seconds, r.at_risk, r.ends, round(r.survival, 9)) for r in found} == {("a", 10.0, 3, 1, round(2 / 3, 9)), ("a", 30.0, 1, 1, 0.0), (None, 5.5, 2, 1, 0.5)}


def test_survival_of_all_segments(spark, sf0001):
    valid = frame_source.valid_frames(spark, sf0001).select("match_id", "event_id", "event_time", "team_scoring_next").toPandas()
    segments = valid.groupby(["match_id", "event_id"]).agg(seconds=("event_time", lambda t: -t.min()), goal=("team_scoring_next", "count")).reset_index()
    matches = spark.read.parquet(f"{sf0001}/matches.parquet").toPandas().sort_values("updated_at").drop_duplicates("match_id", keep="last")
    segments["playlist"] = segments.match_id.map(matches.set_index("match_id").playlist).astype(object).where(lambda p: p.notna(), None)
    expected = {}
    for playlist in set(segments.playlist):
        own, share = segments[segments.playlist.isnull() if playlist is None else segments.playlist == playlist], 1.0
        for seconds in sorted(set(own.seconds[own.goal > 0])):
            goals, at_risk = int(((own.seconds == seconds) & (own.goal > 0)).sum()), int((own.seconds >= seconds).sum())
            share *= 1 - goals / at_risk
            expected[playlist, seconds] = (at_risk, goals, pytest.approx(share, abs=1e-9))
    found = {(r.playlist, r.seconds): (r.at_risk, r.goals, r.survival) for r in players.time_to_goal_survival(spark, sf0001).collect()}
    assert found == expected


# ---------------------------------------------------------------- ratings

def best_ratings(sides: np.ndarray, results: np.ndarray) -> np.ndarray:
    """Newton's method on all ratings at once."""
    r = np.zeros(sides.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-sides @ r))
        r -= np.linalg.solve(sides.T @ (sides * (p * (1 - p))[:, None]) + np.eye(len(r)), sides.T @ (p - results) + r)
    return r


def test_one_match_gives_opposite_ratings(spark):
    seats = spark.createDataFrame([(1, "x", 1, 1.0), (1, "y", -1, 1.0)], "match_id int, player_key string, side int, result double")
    found = {r.player_key: r.rating for r in ratings.rate_players(seats).collect()}
    assert found == {"x": pytest.approx(0.337416, abs=1e-4), "y": pytest.approx(-0.337416, abs=1e-4)}
    assert ratings.rate_players(seats.limit(0)).count() == 0


def test_ratings_recover_the_order_of_strengths(spark):
    rng = np.random.default_rng(0)
    strength = np.linspace(-1.5, 1.5, 12)
    sides = np.zeros((600, 12))
    for row in sides:
        seated = rng.permutation(12)[:6]
        row[seated[:3]], row[seated[3:]] = 1, -1
    results = (rng.random(600) < 1 / (1 + np.exp(-sides @ strength))).astype(float)
    seats = [(int(m), f"p{p:02}", int(sides[m, p]), float(results[m])) for m, p in zip(*np.nonzero(sides), strict=True)]
    found = ratings.rate_players(spark.createDataFrame(seats, "match_id int, player_key string, side int, result double")).toPandas().sort_values("player_key")
    np.testing.assert_allclose(found.rating, best_ratings(sides, results), atol=1e-4)
    assert np.corrcoef(np.argsort(np.argsort(found.rating)), np.arange(12))[0, 1] > 0.95


def test_ratings_of_the_test_matches(spark, sf0001):
    goals = spark.read.parquet(f"{sf0001}/game_frames.parquet").select("match_id", "event_id", "team_scoring_next").dropna().distinct().toPandas()
    matches = {m: 0.5 for m in spark.read.parquet(f"{sf0001}/game_frames.parquet").select("match_id").distinct().toPandas().match_id}
    for match, own in goals.groupby("match_id"):
        ahead = (own.team_scoring_next == 0).sum() - (own.team_scoring_next == 1).sum()
        matches[match] = 0.5 + np.sign(ahead) / 2
    roster = spark.read.parquet(f"{sf0001}/match_players.parquet").toPandas().drop_duplicates(["match_id", "slot"])
    roster = roster[roster.match_id.isin(matches)].assign(key=lambda d: d.player_handle.map(key_of))
    keys, ids = sorted(set(roster.key)), sorted(matches)
    sides = np.zeros((len(ids), len(keys)))
    for row in roster.itertuples():
        sides[ids.index(row.match_id), keys.index(row.key)] += 1 if row.slot < 3 else -1
    expected = dict(zip(keys, best_ratings(sides, np.array([matches[m] for m in ids])), strict=True))
    found = players.player_ratings(spark, sf0001).toPandas().set_index("player_key")
    assert set(found.index) == set(keys)
    np.testing.assert_allclose(found.rating, [expected[k] for k in found.index], atol=1e-4)
    assert found.matches.to_dict() == roster.groupby("key").match_id.nunique().to_dict()


# ---------------------------------------------------------------- passing

def dense_centrality(links: dict[tuple[str, str], int]) -> dict[str, float]:
    names = sorted({name for pair in links for name in pair})
    given = np.zeros((len(names), len(names)))
    for (giver, taker), n in links.items():
        given[names.index(giver), names.index(taker)] = n
    made = given.sum(axis=1, keepdims=True)
    step = np.where(made > 0, given / np.maximum(made, 1), 1 / len(names))
    value = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        value = 0.15 / len(names) + 0.85 * value @ step
    return dict(zip(names, value, strict=True))


def test_centrality_with_players_who_never_pass(spark):
    links = {("a", "b"): 3, ("b", "a"): 1, ("b", "c"): 5, ("d", "c"): 1}
    df = spark.createDataFrame([(*pair, n) for pair, n in links.items()], "giver string, taker string, passes bigint")
    found = passing.centrality(df).toPandas().set_index("player_key")
    expected = dense_centrality(links)
    np.testing.assert_allclose(found.centrality, [expected[k] for k in found.index], rtol=1e-6)
    assert found.centrality.sum() == pytest.approx(1) and found.passes_made.to_dict() == {"a": 3, "b": 6, "c": 0, "d": 1}
    assert passing.centrality(df.limit(0)).count() == 0


def test_centrality_of_the_test_touches(spark, sf0001):
    touches = spark.read.parquet(f"{sf0001}/ball_touches.parquet").toPandas().drop_duplicates("touch_id")
    touches = touches[touches.slot.between(0, 5)].sort_values(["touched_at", "touch_id"])
    roster = spark.read.parquet(f"{sf0001}/match_players.parquet").toPandas()
    seat = {(r.match_id, r.slot): key_of(r.player_handle) for r in roster.itertuples()}
    links: Counter[tuple[str, str]] = Counter()
    for (match, _), own in touches.groupby(["match_id", "event_id"]):
        for a, b in zip(own.slot, own.slot[1:], strict=False):
            pair = seat.get((match, a)), seat.get((match, b))
            if a != b and a // 3 == b // 3 and None not in pair and pair[0] != pair[1]:
                links[pair] += 1
    found = players.touch_network_centrality(spark, sf0001).toPandas().set_index("player_key")
    expected = dense_centrality(links)
    assert set(found.index) == set(expected) and found.passes_made.sum() == sum(links.values()) == found.passes_received.sum()
    np.testing.assert_allclose(found.centrality, [expected[k] for k in found.index], rtol=1e-6)


# ---------------------------------------------------------------- tracks

def test_tracks_by_hand(spark):
    start = dt.datetime(2026, 3, 1)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    moments = [(1, 0.5, 0.0), (2, 2.0, 3.0), (3, 9.5, 9.0), (4, 11.0, None), (5, 12.5, 1.0), (6, 13.0, 7.0), (7, 13.0, 8.0)]
    rows = [(i, 1, 1, at(t), x) for i, t, x in moments]
    df = spark.createDataFrame(rows, "frame_id int, match_id int, event_id int, frame_ts timestamp_ntz, x double")
    names = {f"{o}_pos_{axis}": df.x if o == "ball" else df.x * 0 for o in tracks.OBJECTS for axis in "xyz"}
    found = tracks.fixed_rate_tracks(df.withColumns(names)).where("object = 'ball'").collect()
    assert {(r["at"], r.x, r.z) for r in found} == {(at(1), 1.0, 1.0), (at(2), 3.0, 3.0), (at(13), 8.0, 8.0)}


def test_tracks_match_numpy_interpolation(spark, sf0001):
    cols = [f"{o}_pos_{a}" for o in tracks.OBJECTS for a in "xyz"]
    valid = frame_source.valid_frames(spark, sf0001).select("frame_id", "match_id", "event_id", "frame_ts", *cols).toPandas()
    valid = valid.sort_values(["frame_ts", "frame_id"]).drop_duplicates(["match_id", "event_id", "frame_ts"], keep="last")
    expected = {}
    for (match, event), own in valid.groupby(["match_id", "event_id"]):
        t = own.frame_ts.to_numpy().astype("datetime64[us]").astype(np.int64)
        for second in range(math.ceil(t[0] / 1e6), t[-1] // 1_000_000 + 1):
            us = second * 1_000_000
            i = int(np.searchsorted(t, us))
            if t[i] != us and t[i] - t[i - 1] > 5_000_000:
                continue
            used = [i] if t[i] == us else [i - 1, i]
            for name in tracks.OBJECTS:
                xyz = own[[f"{name}_pos_{a}" for a in "xyz"]].to_numpy(float)[used]
                if not np.isnan(xyz).any():
                    expected[match, event, second, name] = [np.interp(us, t[used], xyz[:, a]) for a in range(3)]
    found = players.fixed_rate_tracks(spark, sf0001).toPandas()
    seconds = found["at"].to_numpy().astype("datetime64[s]").astype(np.int64)
    keys = list(zip(found.match_id, found.event_id, seconds, found.object, strict=True))
    assert len(set(keys)) == len(keys) and set(keys) == set(expected)
    np.testing.assert_allclose(found[["x", "y", "z"]], np.array([expected[k] for k in keys]), atol=1e-6)


# ---------------------------------------------------------------- daily summaries

def within_rank(values: np.ndarray, value: float, share: float) -> bool:
    """Whether a value occurs and its rank is close enough to the wanted one."""
    low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
    wanted, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
    return high >= low and low - slack <= wanted <= high + slack


def test_summaries_answer_for_every_period(spark, sf0001):
    valid = frame_source.valid_frames(spark, sf0001).select("match_id", "frame_ts", "ball_vel_x", "ball_vel_y", "ball_vel_z").toPandas()
    valid["speed"] = np.sqrt((valid[["ball_vel_x", "ball_vel_y", "ball_vel_z"]] ** 2).sum(axis=1, skipna=False))
    roster = spark.read.parquet(f"{sf0001}/match_players.parquet").toPandas()
    seated = defaultdict(set)
    for row in roster.itertuples():
        seated[row.match_id].add(key_of(row.player_handle))
    found = players.mergeable_match_sketches(spark, sf0001).toPandas().set_index("period")
    months = valid.frame_ts.dt.strftime("%Y-%m")
    assert set(found.index) == set(months) | {"all"}
    for period, row in found.iterrows():
        own = valid if period == "all" else valid[months == period]
        n_players = len(set().union(*(seated[m] for m in set(own.match_id))))
        assert row.frames == len(own) and abs(row.players - n_players) <= max(1, 0.05 * n_players)
        speeds = np.sort(own.speed.dropna().to_numpy())
        assert within_rank(speeds, row.speed_p50, 0.5) and within_rank(speeds, row.speed_p95, 0.95)


def test_summaries_without_speeds_or_players(spark):
    frames = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), None, 1.0, 1.0)], "match_id int, frame_ts timestamp_ntz, ball_vel_x double, ball_vel_y double, ball_vel_z double")
    seats = spark.createDataFrame([], "match_id int, player_key string")
    days = daily_summaries.summarise_days(frames, seats).selectExpr("*", "'x' period")
    assert [tuple(r) for r in daily_summaries.answer_periods(days).collect()] == [("x", 1, 0, None, None)]
