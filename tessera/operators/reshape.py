"""Reshaping nested records: flattening structs and discovering JSON key paths."""

from __future__ import annotations

import json
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.payloads import STRING_MAP


def flatten(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Lift every struct leaf to a top-level column named after the leaf.

    One ``select`` built from the schema, in schema order; the row count is
    unchanged.  ``exclude`` lists dotted paths to leave out (arrays, ids).
    Two leaves with the same name are an error rather than a silent clash.
    """
    excluded = set(exclude)
    columns: list[Column] = []
    names: dict[str, str] = {}

    def walk(schema: T.StructType, prefix: tuple[str, ...]) -> None:
        for field in schema.fields:
            path = prefix + (field.name,)
            dotted = ".".join(path)
            if dotted in excluded:
                continue
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path)
                continue
            if field.name in names:
                raise ValueError(f"leaf name {field.name!r} appears at {names[field.name]!r} "
                                 f"and {dotted!r}")
            names[field.name] = dotted
            ref = F.col(path[0])
            for part in path[1:]:
                ref = ref.getField(part)
            columns.append(ref.alias(field.name))

    walk(df.schema, ())
    return df.select(*columns)


# JSON kinds in sorted order; a path's kinds travel as a bit mask over this list.
JSON_KINDS = ["array", "boolean", "null", "number", "object", "string"]
_KIND_BIT = {kind: 1 << i for i, kind in enumerate(JSON_KINDS)}


def _json_kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def _no_json(name: str) -> None:
    """NaN and Infinity, which Python's parser would take, are no JSON."""
    raise ValueError(name)


def _key_paths(text: str | None) -> list[dict[str, object]] | None:
    """Each key path of one JSON object with a mask of its kinds; None for non-objects."""
    if text is None:
        return None
    try:
        root = json.loads(text, parse_constant=_no_json)
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    masks: dict[str, int] = {}
    stack: list[tuple[object, str]] = [(root, "")]
    while stack:
        value, path = stack.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                child_path = f"{path}.{key}" if path else key
                masks[child_path] = masks.get(child_path, 0) | _KIND_BIT[_json_kind(child)]
                stack.append((child, child_path))
        elif isinstance(value, list):
            stack.extend((child, f"{path}[]") for child in value)
    return [{"path": p, "kinds": m} for p, m in masks.items()]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                        T.StructField("kinds", T.IntegerType())])))
def key_paths(texts: pd.Series) -> pd.Series:
    """Arrow-batched: each JSON object's key paths, once each, with a kinds mask."""
    return texts.map(_key_paths)


def json_key_paths(df: DataFrame, text: str) -> DataFrame:
    """Every key path in a set of JSON objects, with its kinds and record count.

    Paths join keys with ``.``; stepping into array elements appends ``[]`` to
    the array's key.  Output: ``path``, ``kinds`` (sorted distinct JSON kinds
    of the values found there) and ``payloads`` (records containing the path).
    Text that is not a JSON object is skipped.

    Nesting depth is unbounded, which no single built-in expression walks, so
    one Arrow-batched helper lists each record's key paths in a single pass,
    each path once with a bit mask of the kinds seen under it.  The rest is a
    hash aggregate (``count`` and ``bit_or``), partial on the map side, so a
    path present in every record costs one row per task in the shuffle.
    """
    rows = df.select(F.explode(key_paths(F.col(text))).alias("p")).select("p.path", "p.kinds")
    summary = rows.groupBy("path").agg(F.count(F.lit(1)).alias("payloads"),
                                       F.bit_or("kinds").alias("_mask"))
    flagged = F.array(*[F.when(F.col("_mask").bitwiseAND(bit) != 0, F.lit(kind))
                        for kind, bit in _KIND_BIT.items()])
    kinds = F.filter(flagged, lambda k: k.isNotNull())
    return summary.select("path", kinds.alias("kinds"), "payloads")


def _as_map(df: DataFrame, payload: str) -> Column:
    """A column of JSON objects as a string map; a map column is taken as it is."""
    parsed = isinstance(df.schema[payload].dataType, T.MapType)
    return F.col(payload) if parsed else F.from_json(F.col(payload), STRING_MAP)


def json_object_keys(df: DataFrame, payload: str, by: str, lower: bool = True, most: int = 10_000
                     ) -> dict[object, list[str]]:
    """Sorted distinct top-level keys of the JSON objects in ``payload``, per value of ``by``.

    ``payload`` is text or an already parsed string map.  One aggregate; only the key names reach the driver (a schema, not data).
    Keys are lower-cased unless ``lower`` is false.  More than ``most`` of them
    are an error: they are data then, and no table could have such columns.
    """
    exploded = df.select(F.col(by), F.explode(F.map_keys(_as_map(df, payload))).alias("_key"))
    if lower:
        exploded = exploded.withColumn("_key", F.lower("_key"))
    names = exploded.distinct().limit(most + 1).collect()
    if len(names) > most:
        raise ValueError(f"payloads have more than {most} different keys")
    found: dict[object, set[str]] = {}
    for row in names:
        found.setdefault(row[0], set()).add(row[1])
    return {group: sorted(keys) for group, keys in found.items()}


def promote_json_keys(df: DataFrame, payload: str, keys: Iterable[str], keep: Iterable[str] = ()
                      ) -> DataFrame:
    """Payload keys as columns named in lower case, plus the ``keep`` columns.

    ``payload`` is JSON text or an already parsed string map.
    Each key is matched in any letter case, so spellings that differ only in
    case share one column, taking the non-null value.  Non-object text gives
    NULL in every key column.  A key that lower-cases onto a ``keep`` column
    is an error rather than a silent overwrite.
    """
    keep = list(keep)
    keys = sorted({k.lower() for k in keys})
    clash = sorted(set(keys) & {c.lower() for c in keep})
    if clash:
        raise ValueError(f"payload key(s) {', '.join(clash)} clash with column(s) kept alongside")
    # Keys are put in lower case once per row; each column then only looks up its place.
    known = F.filter(F.map_entries(_as_map(df, payload)), lambda e: e["value"].isNotNull())
    rows = df.select(*keep, known.alias("_known")).select(
        *keep, F.transform("_known", lambda e: F.lower(e["key"])).alias("_names"), F.col("_known.value").alias("_values"))
    columns = [F.get("_values", F.array_position("_names", key).cast("int") - 1).alias(key) for key in keys]
    return rows.select(*columns, *keep)
