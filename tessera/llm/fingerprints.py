"""Fingerprints of documents that also compare texts of very different length.

The fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  The same shingle is thus kept or left out in every document, so
fingerprints merge by union, and the share of one fingerprint found in another
estimates how much of the text it contains.  The smallest hash is always kept,
which gives even a short text a fingerprint and does not disturb merging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SHINGLE = 5
FRACTION = 0.25


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often and however deep it is used."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """Sorted hashes of the text's word shingles that fall below the fraction.

    Words are split at ASCII white space.  A text with fewer words than a
    shingle counts as one shingle; one without words has an empty fingerprint.
    """
    split = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \\t\\n\\x0B\\f\\r]+")
    none = F.array().cast("array<bigint>")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle + 1, F.lit(1))
        # 40 of the 64 bits keep the written form short.
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, shingle)), 24))

    def below(all_: Column) -> Column:
        few = F.filter(all_, lambda h: h < int(fraction * (1 << 40)))
        return F.array_sort(F.array_distinct(F.concat(few, F.array(F.array_min(all_)))))

    return once(split, lambda words: F.when(words[0] == "", none).otherwise(once(hashes(words), below)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller fingerprint's text that the other one contains, 0 to 1.

    Two empty fingerprints are alike, an empty one and another are not.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by blanks."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), " ")


def with_next_text(docs: DataFrame, block: int = 256) -> DataFrame:
    """Add the text of the next row by id (after the last: the first) as `next_text`.

    Rows are dealt into blocks of `block` consecutive ids and each looks at the
    next row of its block.  Only the first text of each block travels again, to
    serve the last row of the block before.  Rows with equal ids follow each
    other by text; a null id comes first.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))
    docs = docs.withColumn("block", F.floor(number / block))
    firsts = docs.groupBy("block").agg(F.min(F.struct(number.alias("id"), "text")).alias("head"))
    # Blocks are numbered within stretches of a million, so that no task sorts them all.
    stretch = F.floor(F.col("block") / 1_000_000)
    blocks = docs.select("block").distinct().withColumn("stretch", stretch)
    stretches = blocks.groupBy("stretch").agg(F.min("block").alias("start"))
    first = F.min("start").over(Window.partitionBy())
    following = F.coalesce(F.lead("start").over(Window.orderBy("stretch")), first)
    stretches = stretches.select("stretch", following.alias("after"))
    after = F.coalesce(F.lead("block").over(Window.partitionBy("stretch").orderBy("block")), F.col("after"))
    links = blocks.join(stretches, "stretch").select(F.col("block").alias("before"), after.alias("block"))
    heads = firsts.join(links, "block").select(F.col("before").alias("block"), F.col("head.text").alias("head_text"))
    order = Window.partitionBy("block").orderBy(number, "text")
    return (docs.withColumn("next_text", F.lead("text").over(order))
            .withColumn("last", F.lead(F.lit(1)).over(order).isNull())
            .join(heads, "block", "left")
            .withColumn("next_text", F.when(F.col("last"), F.col("head_text")).otherwise(F.col("next_text")))
            .drop("block", "last", "head_text"))


def half_edited(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as many characters from the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of a half-edited text and of the next document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edited = with_next_text(docs).withColumn("edited", half_edited(F.col("text"), F.col("next_text")))
    prints = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                           F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           *[sketch(F.col(c)).alias(c) for c in ("text", "edited", "next_text")])
    return prints.select("doc_id", "n_chars", "edited_sha256", written(F.col("text")).alias("fingerprint"),
                         written(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("text"), F.col("edited")).alias("near_edited"),
                         likeness(F.col("text"), F.col("next_text")).alias("near_next"))
