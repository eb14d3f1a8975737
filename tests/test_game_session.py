"""A game evening of three players from web requests to reports, small enough to add up by hand.

Players, guilds, items and prices are made up for the test.

=========  =====================  ==================================  =====
player     guilds                 bought                              spent
=========  =====================  ==================================  =====
marlowe    tideborn               2 frostedge at 25, 1 oakwall at 8   58
quill      tideborn, emberwatch   1 willowblade at 10, 2 dewdrop at 3  16
osric      none                   1 dewdrop at 3                      3
=========  =====================  ==================================  =====
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import game
from tessera.plans.routing import route_requests
from tessera.sources.messages import read_topic, write_topic
from tessera.sources.tables import GAME_ROUTES_SCHEMA, MESSAGE_SCHEMA, WEB_REQUESTS_SCHEMA

VISITS = [("marlowe", "tideborn"), ("quill", "tideborn"), ("marlowe", "frostedge"), ("quill", "willowblade"), ("osric", ""), ("osric", "dewdrop"),
          ("quill", "emberwatch"), ("marlowe", "oakwall"), ("quill", "dewdrop"), ("marlowe", "frostedge"), ("quill", "dewdrop")]
ROUTES = [("", "default", "swords"), ("tideborn", "tideborn", "guilds"), ("emberwatch", "emberwatch", "guilds"), ("willowblade", "willowblade", "swords"),
          ("frostedge", "frostedge", "swords"), ("oakwall", "oakwall", "shields"), ("mirrorplate", "mirrorplate", "shields"), ("dewdrop", "dewdrop", "potions")]
RECORDS = [("swords_md", {"Sword_Name": "willowblade", "Price": "10"}), ("swords_md", {"Sword_Name": "frostedge", "Price": "25"}),
           ("shields_md", {"Shield_Name": "oakwall", "Price": "8"}), ("shields_md", {"Shield_Name": "mirrorplate", "Price": "40"}),
           ("potions_md", {"Potion_Name": "dewdrop", "Price": "3"}), *(("players", {"Player_ID": p, "Player_Name": p.title()}) for p in ("marlowe", "quill", "osric"))]
NOW = dt.datetime(2031, 3, 9, 20, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def evening(spark, scratch):
    """The messages and the catalog messages of the evening."""
    requests = [(i, NOW + dt.timedelta(minutes=i), "GET", f"/{path}", [{"name": "Host", "value": player}], "192.0.2.1") for i, (player, path) in enumerate(VISITS)]
    events = route_requests(spark.createDataFrame(requests, WEB_REQUESTS_SCHEMA),
                            spark.createDataFrame([(f"/{path}", *rest) for path, *rest in ROUTES], GAME_ROUTES_SCHEMA))
    placed = events.select("topic", F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("received_at").alias("timestamp"), "payload")
    write_topic(placed, f"{scratch}/evening", payload=F.col("payload"))
    records = spark.createDataFrame([(topic, 0, i, NOW, 0, None, bytearray(json.dumps(r).encode())) for i, (topic, r) in enumerate(RECORDS)], MESSAGE_SCHEMA)
    players = F.col("topic") == "players"
    return read_topic(spark, f"{scratch}/evening").unionByName(records.where(players)), records.where(~players)


def by(df, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


def test_each_guild_bills_a_purchase(evening):
    assert by(game.bill_by_player(*evening), "player_id", "total_bill") == {"marlowe": 58, "quill": 32, "osric": 3}
    assert by(game.bill_by_player(*evening, membership="latest"), "player_id", "total_bill") == {"marlowe": 58, "quill": 16, "osric": 3}
    assert by(game.bill_by_guild(*evening), "guild_name", "total_bill") == {"tideborn": 74, "emberwatch": 16, None: 3}
    assert game.billing_row_count(*evening).first().all_events == game.billings(*evening).count() == 3 + 2 * 3 + 1


def test_means_gaps_and_extremes(evening):
    assert by(game.avg_purchase_by_player(*evening), "player_id", "average_purchase_cost") == {"marlowe": 19.33, "quill": 5.33, "osric": 3.0}
    assert by(game.guild_spend_gap(*evening), "guild_name", "pct_over_lowest") == {"tideborn": 362.5, "emberwatch": 0.0}
    assert by(game.spend_extremes(*evening), "extreme", "player_id") == {"highest": "marlowe", "lowest": "osric"}


def test_popularity_knows_sold_and_unsold_items(evening):
    best, worst = (game.popularity_extreme(*evening, "swords", most=most).first() for most in (True, False))
    assert (best.sword_name, best.num_of_purchases, worst.sword_name, worst.num_of_purchases) == ("frostedge", 2, "willowblade", 1)
    assert game.popularity_extreme(*evening, "shields", most=False).first().shield_name == "oakwall"
    assert by(game.item_popularity(*evening).where("category = 'shields'"), "item_name", "purchases") == {"oakwall": 1, "mirrorplate": 0}


def test_a_visit_to_the_root_page_buys_nothing(evening):
    assert by(game.default_hits(evening[0]), "host", "offset") == {"osric": 4}
    assert game.sword_purchases(evening[0]).count() == 3
