"""Reports on events in order, against reference SQL and plain Python, with one very busy key."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from helpers import assert_same, data_dir, duck, duck_rows, plan_text, spark_rows
from pyspark.sql import functions as F

from tessera.jobs import exams, game, ingest, trips
from tessera.operators.scans import nearest, running_sum
from tessera.plans import activity
from tessera.plans import exams as exam_plans
from tessera.plans import trips as trip_plans
from tessera.sources.tables import MESSAGE_SCHEMA

REPORTS = [
    (trips.station_hourly_flow, trips.STATION_HOURLY_FLOW_SQL), (trips.bike_relocations, trips.BIKE_RELOCATIONS_SQL),
    (exams.exam_question_load, exams.EXAM_QUESTION_LOAD_SQL), (game.game_player_sessions, game.GAME_PLAYER_SESSIONS_SQL),
    (game.game_daily_sales, game.GAME_DAILY_SALES_SQL), (game.game_guild_membership_history, game.GAME_GUILD_MEMBERSHIP_HISTORY_SQL),
    (game.game_purchase_reconciliation, game.GAME_PURCHASE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_reference_sql(spark, job, sql, export):
    source = data_dir(export)
    got = spark_rows(job(spark, source))
    assert got
    assert_same(got, duck_rows(duck(source), sql))


def test_scans_equal_a_walk_over_each_key(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["busy"] * 5 + ["a", None]), t // 10, t, rng.choice([None, 1, 2, 5])) for t in range(400)]
    df = spark.createDataFrame(rows, "k string, piece int, t int, v int")
    scan = {"by": ["k"], "piece": "piece", "order": ["t"]}
    df = running_sum(df, F.col("v"), "total", **scan)
    df = nearest(df, F.col("v"), "before", **scan)
    got = {r.t: r for r in nearest(df, F.col("v"), "after", **scan, following=True).collect()}
    assert len(got) == len(rows)
    for k, _, t, _ in rows:
        own = [(u, v) for j, _, u, v in rows if j == k and v is not None]
        assert got[t].total == sum(v for u, v in own if u <= t)
        assert got[t].before == next((v for u, v in reversed(own) if u < t), None)
        assert got[t].after == next((v for u, v in own if u > t), None)


def test_relocations_put_the_trips_in_order_with_one_exchange(spark):
    """The trips are made up: copies, a bike without a number, months without trips, and a trip that never ended."""
    day = lambda month, d: dt.datetime(2024, month, d, 12)
    rows = [(1, 7, day(1, 31), 10, 20, day(1, 31)), (2, 7, day(4, 1), 30, None, day(4, 1)), (3, 7, day(4, 2), 40, 50, day(4, 2)), (4, 7, day(4, 2), 60, 50, day(4, 3)),
            (5, None, day(1, 1), 10, 20, day(1, 1)), (6, None, day(2, 1), 10, 20, day(2, 1)), (7, 8, day(2, 1), 10, 20, day(2, 1))]
    trips_table = spark.createDataFrame(rows + rows, "trip_id long, bike_number long, start_date timestamp_ntz, start_station_id int, end_station_id int, end_date timestamp_ntz")
    moves = trip_plans.relocations(trips_table)
    assert sorted((r.last_trip_id, r.next_trip_id, r.from_station_id, r.to_station_id) for r in moves.collect()) == [(1, 2, 20, 30), (3, 4, 50, 60), (5, 6, 20, 10)]
    ran = plan_text(moves).partition("Initial Plan")[0]
    # Copies are dropped after one exchange, too; the other two have a row for each month of a bike.
    assert len(re.findall(r"[+:]- Exchange", ran)) == 4
    assert "ReusedExchange" in ran and "Join" not in ran


def envelopes(spark, topic: str, events: list[tuple[dt.datetime, dict]]):
    rows = [(topic, 0, i, at, 0, None, bytearray(json.dumps(e).encode())) for i, (at, e) in enumerate(events)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_sessions_run_on_over_slices_and_end_after_the_gap(spark):
    """A player made up for the test: exactly the gap keeps a session, one more microsecond ends it."""
    start = dt.datetime(2024, 5, 1, 23, 50, tzinfo=dt.timezone.utc)
    half = dt.timedelta(minutes=30)
    times = [start, start, start + half, start + 2 * half, start + 3 * half + dt.timedelta(microseconds=1)]
    events = [(t, {"event_type": kind, "host": "p"}) for t, kind in zip(times, ["blade", "default", "axe", "axe", None], strict=True)]
    found = sorted(activity.player_sessions(envelopes(spark, "swords", events)).collect(), key=lambda r: r.session_start)
    assert [(r.events, r.purchases) for r in found] == [(4, 3), (1, 0)]


def test_odd_questions_cost_only_themselves(spark):
    """The attempt is made up for the test."""
    questions = [{"id": "a", "user_correct": True, "options": [{"id": 1, "checked": True}, 7, {"id": "2", "checked": "true"}]}, 5, None,
                 {"id": "b", "user_correct": "true", "options": "none"}, {"id": "c", "options": []}]
    attempt = {"user_exam_id": "x", "exam_name": "E", "sequences": {"questions": questions}}
    others = [{"user_exam_id": "y", "sequences": {"questions": "no"}}, {"user_exam_id": "z", "sequences": json.dumps(attempt["sequences"])}]
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = exam_plans.question_rows(envelopes(spark, "exams", [(at, e) for e in [attempt, attempt, *others]])).orderBy("question_no").collect()
    assert [(r.question_no, r.question_id, r.user_correct, r.option_count, r.checked_option_ids) for r in rows] == [
        (1, "a", True, 3, ["1"]), (2, None, None, None, None), (3, None, None, None, None), (4, "b", None, None, None), (5, "c", None, 0, [])]


def test_the_published_report_equals_the_single_reports(spark):
    source = data_dir("sf0.001")
    lines = {}
    for r in ingest.game_analytics_report(spark, source).collect():
        lines.setdefault(r.report, {})[r.subject] = r.value
    single = {"bill_by_player": (game.game_bill_by_player, "player_id", "total_bill"), "bill_by_guild": (game.game_bill_by_guild, "guild_name", "total_bill"),
              "avg_purchase_by_player": (game.game_avg_purchase_by_player, "player_id", "average_purchase_cost"),
              "most_popular_sword": (game.game_most_popular_sword, "sword_name", "num_of_purchases"),
              "least_popular_sword": (game.game_least_popular_sword, "sword_name", "num_of_purchases"),
              "most_popular_shield": (game.game_most_popular_shield, "shield_name", "num_of_purchases"),
              "least_popular_shield": (game.game_least_popular_shield, "shield_name", "num_of_purchases")}
    assert lines.pop("event_count") == {None: game.game_event_count(spark, source).first()[0]}
    assert lines.keys() == single.keys()
    for report, (job, subject, value) in single.items():
        assert lines[report] == {r[subject]: r[value] for r in job(spark, source).collect()}
