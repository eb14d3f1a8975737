"""Running purchase counts per topic and item, maintained from the event stream.

The stream drops repeated messages by key, then keeps a count per
``(topic, event_type)`` in the state store.  Every micro-batch emits the whole
(small) result table, which replaces the published copy, so readers always see
a complete, consistent table; the checkpoint carries the state across
restarts, so nothing is lost or counted twice.

The partial aggregation runs before the shuffle, so an item bought far more
often than the rest costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.landing import drop_replays, purchase_events
from tessera.sources.messages import MESSAGE_KEY


def item_sales(stream: DataFrame) -> DataFrame:
    """``topic, event_type, purchases`` over distinct purchase messages."""
    bought = purchase_events(stream).select(*MESSAGE_KEY, "timestamp", "event_type")
    return (drop_replays(bought)
            .groupBy("topic", "event_type").agg(F.count(F.lit(1)).alias("purchases")))


def maintain_item_sales(stream: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the sales table at ``path`` current as batches arrive."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (item_sales(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
