"""Small made-up message sets for the billing, popularity and ingest decisions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import game
from tessera.plans.ingest import parsed_table
from tessera.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, items):
    """items: (topic, payload dict or raw text, seconds after T0); offsets are per topic."""
    rows, offsets = [], {}
    for topic, payload, seconds in items:
        offset = offsets.get(topic, 0)
        offsets[topic] = offset + 1
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        rows.append((topic, 0, offset, T0 + dt.timedelta(seconds=seconds), 0, None,
                     None if text is None else text.encode("utf-8")))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _player(pid, seconds=0, name="N", loc="US"):
    return ("players", {"Player_ID": pid, "Player_Name": name, "Player_location": loc,
                        "Guild_Name": "None"}, seconds)


def _catalog(spark, price="10", seconds=0):
    return _messages(spark, [("swords_md", {"Inventory_ID": "SW1", "Sword_Name": "blade",
                                            "Sword_Type": "Iron", "Sword_Length": "40",
                                            "Sword_Weight": "3", "Price": price}, seconds)])


def test_two_joins_double_the_bill_latest_guild_bills_once(spark):
    msgs = _messages(spark, [_player("p1"), ("guilds", {"event_type": "g1", "Host": "p1"}, 1),
                             ("guilds", {"event_type": "g2", "Host": "p1"}, 2),
                             ("swords", {"event_type": "blade", "Host": "p1"}, 3)])
    cat = _catalog(spark)
    assert game.bill_by_player(msgs, cat).first()["total_bill"] == 20
    latest = game.bill_by_player_latest_guild(msgs, cat).first()
    assert (latest["guild_name"], latest["total_bill"]) == ("g2", 10)
    assert sorted(tuple(r) for r in game.bill_by_guild(msgs, cat).collect()) == [("g1", 10), ("g2", 10)]


def test_player_without_purchase_and_unknown_buyer(spark):
    msgs = _messages(spark, [_player("p1"), ("swords", {"event_type": "blade", "host": "stranger"}, 1)])
    rows = [tuple(r) for r in game.billings(msgs, _catalog(spark)).collect()]
    assert rows == [("p1", "N", "US", None, None, None)]
    assert game.billing_row_count(msgs, _catalog(spark)).first()["all_events"] == 1
    assert game.bill_by_player(msgs, _catalog(spark)).first()["total_bill"] is None


def test_player_without_guild_has_null_not_the_text_none(spark):
    msgs = _messages(spark, [_player("p1")])
    assert game.players_full(msgs).first()["guild_name"] is None


def test_unknown_item_forms_the_least_popular_null_group(spark):
    msgs = _messages(spark, [("swords", {"event_type": "blade", "Host": "p1"}, 1),
                             ("swords", {"event_type": "Blade ", "Host": "p1"}, 2)])
    least = game.popularity_extreme(msgs, _catalog(spark), "swords", most=False).first()
    assert least["sword_name"] is None and least["num_of_purchases"] == 0
    most = game.popularity_extreme(msgs, _catalog(spark), "swords", most=True).first()
    assert (most["sword_name"], most["num_of_purchases"]) == ("blade", 1)


def test_republished_item_is_priced_at_its_latest_price(spark):
    cat = _catalog(spark, "10", 0).unionByName(
        _catalog(spark, "12", 100).withColumn("offset", F.lit(5).cast("bigint")))
    msgs = _messages(spark, [("swords", {"event_type": "blade", "Host": "p1"}, 1)])
    assert game.priced(msgs, cat, "swords").first()["price"] == 12
    assert game.catalog(cat).count() == 1


def test_replayed_message_counts_once(spark):
    msgs = _messages(spark, [_player("p1"), ("swords", {"event_type": "blade", "Host": "p1"}, 1)])
    doubled = msgs.unionByName(msgs.where(F.col("topic") == "swords"))
    assert game.all_prices(doubled, _catalog(spark)).count() == 1


def test_leave_is_not_a_join_and_null_event_type_only_archived(spark):
    msgs = _messages(spark, [("guilds", {"event_type": "leave_guild", "Host": "p1"}, 1),
                             ("swords", {"Host": "p1"}, 2), ("swords", '{"event_type": "bla', 3)])
    assert game.guild_joins(msgs).count() == 0
    assert game.sword_purchases(msgs).count() == 0
    assert game.raw_archive(msgs).count() == 3
    reasons = sorted(r["reason"] for r in game.bad_messages(msgs).collect())
    assert reasons == ["malformed"]


def test_payload_key_named_timestamp_is_a_clear_error(spark):
    msgs = _messages(spark, [("swords", {"event_type": "blade", "timestamp": "x"}, 1)])
    archive = game.raw_archive(msgs, typed=True).withColumn("topic", F.lit("swords"))
    with pytest.raises(ValueError, match="timestamp"):
        parsed_table(archive, "swords", ["event_type", "timestamp"], None, None)


def test_keys_differing_in_case_share_a_column(spark):
    msgs = _messages(spark, [("swords", {"event_type": "a", "Host": "p1"}, 1),
                             ("swords", {"event_type": "b", "host": "p2"}, 2)])
    archive = game.raw_archive(msgs, typed=True)
    table = parsed_table(archive, "swords", ["event_type", "host"], None, None)
    assert sorted(r["host"] for r in table.collect()) == ["p1", "p2"]


def test_catalog_merge_keeps_newest_across_batches_and_reruns(spark, scratch):
    from tessera.plans.catalog import merge_catalog
    path = scratch + "/catalog_merge"
    newer = _catalog(spark, "12", 100).withColumn("offset", F.lit(5).cast("bigint"))
    older = _catalog(spark, "10", 0)
    assert merge_catalog(spark, newer, path).first()["price"] == 12
    # An older record arriving later, or a replay, does not replace the newer one.
    assert merge_catalog(spark, older, path).first()["price"] == 12
    assert merge_catalog(spark, newer.unionByName(newer), path).collect() == \
        merge_catalog(spark, newer, path).collect()
    assert spark.read.parquet(path).count() == 1


def test_players_merge_takes_the_latest_record(spark, scratch):
    from tessera.plans.catalog import merge_players
    path = scratch + "/players_merge"
    merge_players(spark, _messages(spark, [_player("p1", 0, loc="US")]), path)
    moved = _messages(spark, [_player("p1", 50, loc="KR")]).withColumn("offset", F.lit(9).cast("bigint"))
    rows = merge_players(spark, moved, path).collect()
    assert [(r["player_id"], r["player_location"]) for r in rows] == [("p1", "KR")]


def test_latest_membership_bills_each_purchase_once(spark):
    msgs = _messages(spark, [_player("p1"), ("guilds", {"event_type": "g1", "Host": "p1"}, 1),
                             ("guilds", {"event_type": "g2", "Host": "p1"}, 2),
                             ("swords", {"event_type": "blade", "Host": "p1"}, 3)])
    cat = _catalog(spark)
    assert game.bill_by_player(msgs, cat, membership="latest").first()["total_bill"] == 10
    assert [tuple(r) for r in game.bill_by_guild(msgs, cat, membership="latest").collect()] == [("g2", 10)]
    with pytest.raises(ValueError):
        game.bill_by_player(msgs, cat, membership="first")


def test_invalid_utf8_payload_is_bad_not_a_purchase(spark):
    # Made-up message whose bytes are deliberately not valid UTF-8.
    row = ("swords", 0, 0, T0, 0, None, b'{"event_type": "blade", "Host": "p\xff"}')
    msgs = spark.createDataFrame([row], MESSAGE_SCHEMA)
    assert game.sword_purchases(msgs).count() == 0
    assert [r["reason"] for r in game.bad_messages(msgs).collect()] == ["malformed"]
