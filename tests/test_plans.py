"""Physical plan shapes: work stays in the JVM, lookups broadcast, filters reach the scan."""

from __future__ import annotations

from helpers import data_dir, plan_text

from tessera.jobs import exams, game, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _text(df):
    return plan_text(df)


def test_no_python_evaluation_in_reports(spark):
    source = data_dir("sf0.01")
    for df in (trips.trips_commuter_top_routes(spark, source), game.game_bill_by_player(spark, source),
               game.game_billings(spark, source), exams.exams_flat(spark, source),
               game.game_item_popularity(spark, source)):
        text = _text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_catalog_is_broadcast_into_pricing(spark):
    text = _text(game.game_all_prices(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin LeftOuter BuildRight" in text
    assert "BroadcastExchange" in text


def test_purchase_filter_and_topic_reach_the_scan(spark):
    text = _text(game.game_sword_purchases(spark, data_dir("sf0.01")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(topic,swords)" in line for line in pushed)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in text


def test_deduplication_is_a_hash_aggregate(spark):
    source = data_dir("sf0.01")
    for df in (trips.trips_top_routes(spark, source), game.game_sword_purchases(spark, source),
               exams.exams_scores(spark, source)):
        text = _text(df)
        assert "HashAggregate" in text
        assert "SortAggregate" not in text


def test_extremes_avoid_single_partition_windows(spark):
    for df in (game.game_spend_extremes(spark, data_dir("sf0.01")),
               exams.exams_least_taken(spark, data_dir("sf0.01"))):
        text = _text(df)
        # Only partial aggregates (one row per task) may meet in one partition.
        assert "Window" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
