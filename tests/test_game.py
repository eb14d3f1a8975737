"""Game jobs against reference SQL on the small and the dirty exports."""

from __future__ import annotations

import pytest

from helpers import assert_same, data_dir, duck, duck_rows, spark_rows
from tessera.jobs import game as jobs

CASES = [
    ("game_sword_purchases", jobs.GAME_SWORD_PURCHASES_SQL),
    ("game_default_hits", jobs.GAME_DEFAULT_HITS_SQL),
    ("game_guild_joins", jobs.GAME_GUILD_JOINS_SQL),
    ("game_players_full", jobs.GAME_PLAYERS_FULL_SQL),
    ("game_swords_price", jobs.GAME_SWORDS_PRICE_SQL),
    ("game_shields_price", jobs.GAME_SHIELDS_PRICE_SQL),
    ("game_potions_price", jobs.GAME_POTIONS_PRICE_SQL),
    ("game_all_prices", jobs.GAME_ALL_PRICES_SQL),
    ("game_billings", jobs.GAME_BILLINGS_SQL),
    ("game_event_count", jobs.GAME_EVENT_COUNT_SQL),
    ("game_bill_by_player", jobs.GAME_BILL_BY_PLAYER_SQL),
    ("game_avg_purchase_by_player", jobs.GAME_AVG_PURCHASE_BY_PLAYER_SQL),
    ("game_bill_by_guild", jobs.GAME_BILL_BY_GUILD_SQL),
    ("game_spend_extremes", jobs.GAME_SPEND_EXTREMES_SQL),
    ("game_guild_spend_gap", jobs.GAME_GUILD_SPEND_GAP_SQL),
    ("game_bill_by_player_latest_guild", jobs.GAME_BILL_BY_PLAYER_LATEST_GUILD_SQL),
    ("game_swords_details", jobs.GAME_SWORDS_DETAILS_SQL),
    ("game_shields_details", jobs.GAME_SHIELDS_DETAILS_SQL),
    ("game_most_popular_sword", jobs.GAME_MOST_POPULAR_SWORD_SQL),
    ("game_least_popular_sword", jobs.GAME_LEAST_POPULAR_SWORD_SQL),
    ("game_most_popular_shield", jobs.GAME_MOST_POPULAR_SHIELD_SQL),
    ("game_least_popular_shield", jobs.GAME_LEAST_POPULAR_SHIELD_SQL),
    ("game_item_popularity", jobs.GAME_ITEM_POPULARITY_SQL),
    ("game_topic_counts", jobs.GAME_TOPIC_COUNTS_SQL),
    ("game_bad_messages", jobs.GAME_BAD_MESSAGES_SQL),
    ("catalog_upsert", jobs.CATALOG_UPSERT_SQL),
    ("players_upsert", jobs.PLAYERS_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    source = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, source))
    want = duck_rows(duck(source), sql)
    assert_same(got, want)
