"""JSON payload expressions, all evaluated in the JVM.

Game payloads are flat JSON objects whose values are strings; keys are
case-sensitive, except that the player key arrives both as ``Host`` and
``host``.  Parsing to ``map<string,string>`` keeps every key whatever its case
and yields NULL for text that is not a JSON object (malformed, truncated, an
array or a bare scalar), which doubles as the validity test.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"
# Accept JSON as the standard defines it, without Spark's extensions.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "~end~"
# Numbers that a variant would round: more than 38 digits, or an exponent.
_INEXACT = r"[0-9.]{38}|[0-9][eE]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _framed(text: Column, kind: str, end: str) -> Column:
    """The value that the whole text is, as an array of one; NULL for anything else.

    The text becomes the first of two elements in an array.  Whatever follows
    the value, or is no JSON at all, then breaks the array or moves its end.
    """
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), f"array<{kind}>", STRICT)
    last = (lambda a: F.get(a, 1)) if kind == "string" else (lambda a: F.get(a, 1)[_END])
    return once(array, lambda a: F.when((F.size(a) == 2) & (last(a) == _END) & F.get(a, 0).isNotNull(), F.slice(a, 1, 1)))


def json_objects(text: Column | str, fields: str | None = None) -> Column:
    """An array holding the JSON object that the whole text is; NULL where it is none.

    The object is a string map, whose values other than strings are JSON text,
    or a struct of ``fields`` (``name type, ...``), where a value of another type is NULL.
    ``explode`` of the array parses each text once and drops the invalid ones.
    """
    kind = f"struct<{fields}, `{_END}` string>" if fields else STRING_MAP
    return _framed(_col(text), kind, f'{{"{_END}":"{_END}"}}')


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one valid JSON object."""
    return json_objects(text).isNotNull()


def payload_map(text: Column | str) -> Column:
    """JSON object text to a string map; NULL unless the whole text is an object.

    Non-string values come back as their JSON text.
    """
    return F.get(json_objects(text), 0)


def get_ignoring_case(payload: Column | str, key: str) -> Column:
    """Value of ``key`` in a string map, matching the key in any letter case.

    When several spellings are present the first non-null value wins.
    """
    wanted = key.lower()
    matches = F.map_filter(_col(payload), lambda k, v: (F.lower(k) == F.lit(wanted)) & v.isNotNull())
    return F.try_element_at(F.map_values(matches), F.lit(1))


def normalize_json(text: Column | str) -> Column:
    """Re-serialise JSON text compactly; NULL when it is not valid JSON.

    The result parses to the same value as the input (same keys in the same
    case, same values, non-ASCII text kept as is).  Objects that repeat a key
    and numbers of a precision that Spark lacks keep the text they had.
    """
    exact = F.get(_framed(_col(text), "string", f'"{_END}"'), 0)
    return once(exact, lambda t: F.when(t.rlike(_INEXACT), t).otherwise(F.coalesce(F.to_json(F.try_parse_json(t)), t)))


def override_fields(text: Column | str, values: Mapping[str, str]) -> Column:
    """Set chosen keys of a JSON object to fixed text, adding absent ones.

    Other keys keep their values, written as they were; of a repeated key the
    last value counts, as it does for JSON readers.  NULL for non-objects.
    """
    text = _col(text)
    added = F.create_map(*[part for k, v in values.items() for part in (F.lit(k), F.lit(v).cast("variant"))]) if values else F.create_map()
    added = added.cast(VARIANT_MAP)

    def written(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        plain = ~text.rlike(_INEXACT) & (F.size(F.array_distinct(keys)) == F.size(keys))
        merged = F.map_zip_with(parsed, added, lambda k, old, new: F.coalesce(new, old))
        return F.when(plain, F.to_json(merged, {"ignoreNullFields": "false"})).otherwise(_override_text(text, values))

    return once(F.from_json(text, VARIANT_MAP), written)


def _override_text(text: Column, values: Mapping[str, str]) -> Column:
    """:func:`override_fields` for objects that variants can't hold exactly: values are copied as text."""
    quoted = lambda s: F.to_json(s.cast("variant"))
    fixed = F.array(*[F.lit(f"{json.dumps(k, ensure_ascii=False)}:{json.dumps(v, ensure_ascii=False)}") for k, v in values.items()]).cast("array<string>")
    is_string = F.transform(F.map_values(F.from_json(text, VARIANT_MAP)), lambda v: F.schema_of_variant(v) == "STRING")

    def written(parsed: Column) -> Column:
        keys, kept = F.map_keys(parsed["object"]), F.map_values(parsed["object"])

        def pair(key: Column, i: Column) -> Column:
            value = F.get(kept, i)
            later = F.array_contains(F.slice(keys, i + 2, F.size(keys)), key)
            return F.when(~key.isin(*values) & ~later, F.concat(
                quoted(key), F.lit(":"), F.when(F.get(parsed["is_string"], i), quoted(value)).otherwise(F.coalesce(value, F.lit("null")))))

        return F.concat(F.lit("{"), F.array_join(F.concat(F.array_compact(F.transform(keys, pair)), fixed), ","), F.lit("}"))

    return once(F.struct(payload_map(text).alias("object"), is_string.alias("is_string")), written)


def utc_text(ts: Column | str) -> Column:
    """Instant as UTC wall-clock text, ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    The fraction keeps no trailing zeros and is absent when zero; the result
    does not depend on the session time zone.
    """
    # Counting from the epoch never passes through local time, which repeats an hour each autumn.
    since = F.make_dt_interval(secs=(F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")


def normalize_payload(df: DataFrame, text: str, fn: Callable[[str], str] | None = None,
                      out: str = "munged") -> DataFrame:
    """Add ``out``: each payload re-serialised, by default with built-in JSON functions.

    ``fn`` replaces the default with a caller's own text-to-text function,
    applied in Arrow batches (NULL in, NULL out); the default stays in the JVM.
    """
    if fn is None:
        return df.withColumn(out, normalize_json(text))

    @F.pandas_udf(T.StringType())
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else fn(t))

    return df.withColumn(out, apply(F.col(text)))
