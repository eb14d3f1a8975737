"""Counting and summing operators.

All of them are plain ``agg``/``groupBy`` calls, so Spark plans a partial
(map-side) aggregate before the shuffle: a hot key costs one row per map task
in the exchange, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, where: Column | None = None, name: str = "n") -> DataFrame:
    """Global row count (optionally of rows meeting ``where``); one row even when empty."""
    counted = F.count_if(where) if where is not None else F.count(F.lit(1))
    return df.agg(counted.cast("bigint").alias(name))


def time_span(df: DataFrame, start: str, end: str, first: str = "first_start",
              last: str = "last_end") -> DataFrame:
    """Earliest ``start`` and latest ``end``; NULLs ignored."""
    return df.agg(F.min(start).alias(first), F.max(end).alias(last))


def distinct_count(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Exact number of distinct values (tuples); rows with a NULL in any column are skipped."""
    return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias(name))


def approx_distinct_count(df: DataFrame, col: str, name: str = "estimate",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values.

    Memory per task is fixed by ``rsd`` (about 2**14 registers at 1%), so the
    estimate is safe at any volume; copies of a value do not change it.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def frequency(df: DataFrame, keys: Sequence[Column | str], name: str = "frequency",
              of: Column | str | None = None) -> DataFrame:
    """Rows per group, or non-null values of ``of`` per group."""
    counted = F.count(_col(of)) if of is not None else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name))


def total_by(df: DataFrame, keys: Sequence[Column | str], amount: Column | str,
             name: str = "total") -> DataFrame:
    """Grouped sum; NULL when every amount in a group is NULL."""
    return df.groupBy(*keys).agg(F.sum(_col(amount)).cast("bigint").alias(name))


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded to ``scale`` places, halves away from zero.

    Whole numbers decide the rounding: neither the binary form of a fraction
    nor an earlier rounding step can shift a half.
    """
    units, twice = F.abs(total).cast("decimal(38,0)") * (2 * 10 ** scale) + count, count.cast("decimal(38,0)") * 2
    rounded = ((units - units % twice) / twice).cast("double") / 10 ** scale
    return F.when(count > 0, F.when(total < 0, -rounded).otherwise(rounded))


def average_by(df: DataFrame, keys: Sequence[Column | str], amount: Column | str,
               name: str = "average", scale: int = 2) -> DataFrame:
    """Grouped mean of non-null amounts, rounded half up."""
    amount = _col(amount)
    return (df.groupBy(*keys)
            .agg(F.sum(amount).alias("_total"), F.count(amount).alias("_n"))
            .withColumn(name, mean_half_up(F.col("_total"), F.col("_n"), scale))
            .drop("_total", "_n"))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is zero."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
