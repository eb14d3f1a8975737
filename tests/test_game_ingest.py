"""Ingest, archive, masking, routing and views: round trips and brute-force checks."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, duck, duck_rows, plan_text
from tessera.jobs import game as jobs
from tessera.jobs import ingest as ingest_jobs
from tessera.plans import game as plan
from tessera.plans.ingest import EmptyTopicError, ingest_game
from tessera.plans.routing import route_requests
from tessera.sources.tables import GAME_ROUTES_SCHEMA, MESSAGE_SCHEMA, WEB_REQUESTS_SCHEMA


def _parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_raw_archive_keeps_every_message_once(spark):
    source = data_dir("odd")
    got = jobs.game_raw_archive(spark, source).collect()
    con = duck(source)
    want = duck_rows(con, "SELECT count(*) FROM (SELECT DISTINCT topic, \"partition\", \"offset\" FROM ("
                          "SELECT topic, \"partition\", \"offset\" FROM game_messages UNION ALL "
                          "SELECT topic, \"partition\", \"offset\" FROM catalog_messages) u) d")[0][0]
    assert len(got) == want
    for row in got:
        if row["raw"] is None or _parse(row["raw"]) is None:
            assert row["munged"] is None
        else:
            assert _parse(row["munged"]) == _parse(row["raw"])
    times = duck_rows(con, "SELECT topic, \"partition\", \"offset\", "
                           "CAST(CAST(\"timestamp\" AT TIME ZONE 'UTC' AS TIMESTAMP) AS VARCHAR) FROM game_messages")
    expected = {(t, p, o): s for t, p, o, s in times}
    for row in got:
        if row["topic"] in plan.GAME_TOPICS:
            assert row["timestamp"] == expected[(row["topic"], row["partition"], row["offset"])]


def test_archive_time_text_ignores_session_zone(spark):
    rows = [("swords", 0, 0, dt.datetime(2025, 1, 31, 0, 0, 0, 1000, tzinfo=dt.timezone.utc), 0,
             None, b'{"event_type": "x"}')]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert plan.raw_archive(df).first()["timestamp"] == "2025-01-31 00:00:00.001"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_payload_mask_sets_and_adds_keys(spark):
    source = data_dir("odd")
    masked = {(r["topic"], r["partition"], r["offset"]): r["payload"]
              for r in jobs.game_payload_mask(spark, source).collect()}
    raws = spark.read.parquet(source + "/game_messages.parquet").select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("raw")).collect()
    expected = {}
    for r in raws:
        value = _parse(r["raw"])
        if isinstance(value, dict):
            value.update({"User-Agent": "redacted", "source": "game"})
            expected[(r["topic"], r["partition"], r["offset"])] = value
    assert {k: _parse(v) for k, v in masked.items()} == expected


def test_active_players_estimate_within_five_percent(spark):
    source = data_dir("sf0.01")
    est = jobs.game_active_players_approx(spark, source).first()["players_estimate"]
    exact = duck_rows(duck(source), jobs.GAME_CTE + "SELECT count(DISTINCT host) FROM ge WHERE topic IN "
                      "('swords', 'shields', 'potions') AND event_type IS NOT NULL AND event_type <> 'default'")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_ingest_publishes_tables_and_reruns_identically(spark):
    source = data_dir("odd")
    first = {r["table_name"]: r["row_count"] for r in ingest_jobs.game_ingest(spark, source).collect()}
    con = duck(source)
    assert first["swords_md"] == duck_rows(con, jobs.GAME_CTE + "SELECT count(*) FROM sw")[0][0]
    assert first["players_events"] == duck_rows(con, jobs.GAME_CTE + "SELECT count(*) FROM pl")[0][0]
    assert first["guild_join_events"] == duck_rows(con, jobs.GAME_CTE + "SELECT count(*) FROM jn")[0][0]
    assert first["shield_events"] == duck_rows(
        con, jobs.GAME_CTE + "SELECT count(*) FROM ge WHERE topic = 'shields'")[0][0]
    columns = spark.table(f"{ingest_jobs.ingest_database(source)}.swords_events").columns
    assert "host" in columns and "event_type" in columns and columns[-1] == "timestamp"
    assert all(c == c.lower() for c in columns)
    again = {r["table_name"]: r["row_count"] for r in ingest_jobs.game_ingest(spark, source).collect()}
    assert again == first


def test_ingest_refuses_an_empty_topic_before_writing(spark, scratch):
    rows = [(t, 0, 0, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 0, None, b'{"event_type": "x"}')
            for t in plan.ALL_TOPICS if t != "potions_md"]
    out = scratch + "/ingest_empty"
    with pytest.raises(EmptyTopicError, match="potions_md"):
        ingest_game(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), out)
    import os
    assert not os.path.exists(out)


def test_views_publish_over_tables(spark):
    current = spark.catalog.currentDatabase()
    counts = {r["view_name"]: r["row_count"]
              for r in ingest_jobs.game_catalog_views(spark, data_dir("odd")).collect()}
    assert spark.catalog.currentDatabase() == current
    con = duck(data_dir("odd"))
    assert counts["billings"] > 0
    assert counts["all_prices"] == duck_rows(con, jobs.GAME_CTE + "SELECT count(*) FROM ap")[0][0]
    assert counts["players_full"] == duck_rows(con, jobs.GAME_CTE + "SELECT count(*) FROM pf")[0][0]


def _brute_force_routes(requests, routes):
    table = {r["path"]: (r["event_type"], r["topic"]) for r in routes}
    seen, out = set(), {}
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if r["method"] not in ("GET", "HEAD") or r["path"] not in table:
            continue
        event_type, topic = table[r["path"]]
        payload = {"event_type": event_type}
        for h in r["headers"]:
            payload[h["name"]] = h["value"]
        host = next((h["value"] for h in r["headers"] if h["name"].lower() == "host"), None)
        out[r["request_id"]] = (topic, payload["event_type"], host, payload)
    return out


def test_routing_matches_brute_force(spark):
    source = data_dir("odd")
    requests = spark.read.parquet(source + "/web_requests.parquet")
    routes = spark.read.parquet(source + "/game_routes.parquet")
    got = {r["request_id"]: (r["topic"], r["event_type"], r["host"], json.loads(r["payload"]))
           for r in route_requests(requests, routes).collect()}
    assert got == _brute_force_routes(requests.collect(), routes.collect())


def test_routing_header_clash_and_repeats(spark):
    # Made-up requests: a header named event_type, a repeated header, a trailing slash.
    headers = [{"name": "Host", "value": "p1"}, {"name": "event_type", "value": "forged"},
               {"name": "Accept", "value": "a"}, {"name": "Accept", "value": "b"}]
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame([(1, when, "GET", "/moonblade", headers, "10.0.0.1"),
                                      (2, when, "GET", "/moonblade/", headers, "10.0.0.1"),
                                      (3, when, "POST", "/moonblade", headers, "10.0.0.1")],
                                     WEB_REQUESTS_SCHEMA)
    routes = spark.createDataFrame([("/moonblade", "moonblade", "swords")], GAME_ROUTES_SCHEMA)
    rows = route_requests(requests, routes).collect()
    assert [r["request_id"] for r in rows] == [1]
    assert rows[0]["event_type"] == "forged"
    assert json.loads(rows[0]["payload"]) == {"event_type": "forged", "Host": "p1", "Accept": "b"}


def test_request_routing_job_lands_messages(spark):
    out = ingest_jobs.request_routing(spark, data_dir("odd"))
    assert set(out.columns) == {"request_id", "received_at", "topic", "event_type", "host", "payload"}
    assert out.count() > 0


def test_reports_read_the_archive_like_the_export(spark):
    from tessera.sources.messages import read_archive
    source = data_dir("odd")
    jobs.game_raw_archive(spark, source)
    from tessera.session import output_path, source_key
    archived = read_archive(spark, output_path(spark, "raw_archive", source_key(source)))
    game_topics = archived.where(F.col("topic").isin(*plan.GAME_TOPICS))
    catalog = archived.where(F.col("topic").isin(*plan.CATALOG_TOPICS))
    got = sorted(tuple(r) for r in plan.bill_by_player(game_topics, catalog).collect())
    want = sorted(tuple(r) for r in jobs.game_bill_by_player(spark, source).collect())
    assert got == want
    for report in (plan.bill_by_player, plan.popularity_extreme):
        choice = {"category": "swords", "most": True} if report is plan.popularity_extreme else {}
        assert "from_json" not in plan_text(report(game_topics, catalog, **choice))
    text = plan_text(plan.guild_joins(archived))
    assert "PartitionFilters: [isnotnull(topic" in text
    assert "Exchange" in plan_text(plan.sword_purchases(jobs.load_game(spark, source)))


def test_routed_messages_read_back_as_distinct_topic_messages(spark):
    from tessera.sources.messages import read_topic
    routed = ingest_jobs.request_routing(spark, data_dir("odd"))
    n = routed.count()
    back = read_topic(spark, ingest_jobs.routed_sink(spark, data_dir("odd")))
    assert back.where(F.col("offset").isNull()).count() == 0
    assert back.select("topic", "partition", "offset").distinct().count() == n
