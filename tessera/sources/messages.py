"""Message topics: bounded reads, streaming reads and keyless JSON writes.

A topic is read either from a Kafka cluster or from a Parquet folder that holds
the same envelope columns (``topic, partition, offset, timestamp,
timestampType, key, value``), which is how exported topics are shipped.  The
pair ``(topic, partition, offset)`` names one message; exports may repeat a
message, so consumers call :func:`distinct_messages` before counting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import source_key
from tessera.sources.tables import MESSAGE_SCHEMA, table_path

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, source: str, topics: Iterable[str] | None = None,
               fmt: str = "parquet", starting: str = "earliest", ending: str = "latest",
               min_partitions: int | None = None) -> DataFrame:
    """Bounded scan of one or more topics into envelope rows.

    ``fmt='kafka'`` treats ``source`` as bootstrap servers; ``fmt='parquet'``
    treats it as a file or folder of envelope rows, where the topic filter is
    pushed into the scan.
    """
    topics = list(topics) if topics is not None else None
    if fmt == "kafka":
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("startingOffsets", starting)
                  .option("endingOffsets", ending))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(source)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def read_archive(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Envelope rows from a raw archive written partitioned by topic.

    The archive keeps each distinct message's text, its typed ``message_time``
    and its parsed ``payload``.  Read back as envelopes with that payload, it
    serves the same reports as an export, without parsing JSON again; a topic
    filter becomes partition pruning instead of a scan of every topic.
    """
    df = spark.read.parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select("topic", "partition", "offset", F.col("message_time").alias("timestamp"),
                     F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
                     F.col("raw").cast("binary").alias("value"), "payload")


def stream_topic(spark: SparkSession, source: str, topics: Iterable[str] | None = None,
                 fmt: str = "parquet", starting: str = "earliest",
                 file_glob: str | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Follow topics continuously from the earliest message.

    For Parquet, ``source`` must be a folder; ``file_glob`` restricts which of
    its files belong to the topic export.
    """
    topics = list(topics) if topics is not None else None
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("startingOffsets", starting))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def follow_export(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, str]:
    """Stream an exported message table, and name the state that belongs to it.

    A folder export is followed as its files arrive.  A single file never
    grows, it is only replaced; the name therefore holds its size and time, so
    that a new file is processed afresh.
    """
    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    status = (jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
              .getFileStatus(jvm.org.apache.hadoop.fs.Path(path)))
    if status.isDirectory():
        return stream_topic(spark, path), source_key(source_dir)
    version = f"{source_key(source_dir)}-{status.getLen()}-{status.getModificationTime()}"
    return stream_topic(spark, source_dir, file_glob=f"{name}.parquet"), version


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message of a batch export.

    Exported copies of a message are identical rows, so a whole-row
    ``distinct()`` keeps one of each as a hash aggregate.  Streams
    remember the offsets they have seen instead.
    """
    return df.distinct()


def as_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))


def decode_messages(df: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset")
                    ) -> DataFrame:
    """Envelope rows to ``raw`` payload text plus the message ``timestamp``."""
    return df.select(*keep, as_text("value").alias("raw"), "timestamp")


def write_topic(df: DataFrame, sink: str, payload: Column, topic: str | Column | None = None,
                fmt: str = "parquet") -> None:
    """Append rows as keyless JSON messages to a fixed or per-row topic.

    Kafka assigns partition, offset and time itself.  The Parquet form keeps
    the envelope columns and is partitioned by topic, so readers of one topic
    prune the others.
    """
    if topic is None:
        topic_col = F.col("topic")
    elif isinstance(topic, str):
        topic_col = F.lit(topic)
    else:
        topic_col = topic
    carried = [c for c in df.columns if c in ("partition", "offset", "timestamp")]
    messages = df.select(topic_col.alias("topic"), F.lit(None).cast("binary").alias("key"),
                         payload.cast("binary").alias("value"), *carried)
    if fmt == "kafka":
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink).save())
        return
    for name, dtype in (("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp")):
        if name not in messages.columns:
            messages = messages.withColumn(name, F.lit(None).cast(dtype))
    messages = messages.withColumn("timestampType", F.lit(0))
    (messages.select("partition", "offset", "timestamp", "timestampType", "key", "value", "topic")
     .hint("rebalance", "topic")
     .write.mode("append").partitionBy("topic").parquet(sink))
