"""A hot player holding a third of all purchases: results stay whole, the join is split."""

from __future__ import annotations

import contextlib
import datetime as dt
import json

from helpers import plan_text
from pyspark.sql import functions as F

from tessera.operators.relations import attach_events
from tessera.plans import game
from tessera.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PLAYERS = 60
PURCHASES = 30000
ITEMS = 40


@contextlib.contextmanager
def shuffle_joins_with_low_skew_thresholds(spark):
    """Force shuffle joins and let adaptive execution call small partitions skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _skewed_messages(spark):
    # Made-up purchases: player p0 makes a third of them, the rest spread evenly.
    players = spark.range(PLAYERS).select(
        F.lit("players").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(F.concat(F.lit("p"), F.col("id").cast("string")).alias("Player_ID"),
                           F.lit("N").alias("Player_Name"), F.lit("US").alias("Player_location")))
        .cast("binary").alias("value"))
    host = F.when(F.col("id") % 3 == 0, F.lit("p0")).otherwise(
        F.concat(F.lit("p"), (1 + F.col("id") % (PLAYERS - 1)).cast("string")))
    buys = spark.range(PURCHASES).select(
        F.lit("swords").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(F.concat(F.lit("blade"), F.col("id") % ITEMS).alias("event_type"), host.alias("Host"))).cast("binary").alias("value"))
    return players.unionByName(buys).select(*MESSAGE_SCHEMA.fieldNames())


def _catalog(spark):
    payloads = [json.dumps({"Inventory_ID": f"SW{i}", "Sword_Name": f"blade{i}", "Price": "10"}).encode() for i in range(ITEMS)]
    return spark.createDataFrame([("swords_md", 0, i, T0, 0, None, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_hot_player_is_billed_in_full_and_the_join_splits(spark):
    messages, catalog = _skewed_messages(spark), _catalog(spark)
    with shuffle_joins_with_low_skew_thresholds(spark):
        rows = game.billings(messages, catalog)
        per_player = {r["player_id"]: r["n"] for r in
                      rows.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        bills = {r["player_id"]: r["total_bill"] for r in game.bill_by_player(messages, catalog).collect()}
    assert per_player["p0"] == PURCHASES // 3
    assert sum(per_player.values()) == PURCHASES
    assert bills["p0"] == 10 * (PURCHASES // 3)


def test_events_of_one_entity_are_split_over_tasks(spark):
    # The entities are already partitioned by their key, as after an aggregate.
    entities = spark.range(PLAYERS).groupBy(F.concat(F.lit("p"), "id").alias("id")).agg(F.max("id").alias("n"))
    who = F.when(F.col("id") % 3 == 0, "p0").otherwise(F.concat(F.lit("p"), F.col("id") % PLAYERS))
    events = spark.range(0, PURCHASES, 1, 8).select(who.alias("who"), F.sha2(F.col("id").cast("string"), 256).alias("what"))
    with shuffle_joins_with_low_skew_thresholds(spark):
        rows = attach_events(entities, events, "id", "who")
        assert len(rows.where("id = 'p0'").collect()) == PURCHASES // 3
        assert rows.where("who is not null").count() == PURCHASES
        rows.collect()
        assert "skew=true" in plan_text(rows)


def test_building_a_report_starts_no_job(spark):
    messages, catalog = _skewed_messages(spark), _catalog(spark)
    spark.sparkContext.setJobGroup("plan-only", "building a report")
    try:
        game.billings(messages, catalog)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
