"""Find secrets in text: known formats, and strings too random to be words.

Everything is built from Spark's own string and array functions.  Known
formats are three patterns.  Other secrets show by their randomness: a window
slides over each long unbroken string, character counts are updated by the one
character that enters and the one that leaves, and the string is reported
where the window's Shannon entropy exceeds the limit of its character class.
A smaller alphabet gives less entropy, so it has a lower limit.  Letters of one
case alone are never reported: nothing here tells them from joined words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


class Kind(NamedTuple):
    """A known format: matches of `pattern` whose `group` has at least `least` characters."""
    name: str
    pattern: str
    group: int
    least: int


KINDS = [
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20),
    # Only whole runs of at least 24: the shorter runs in every word would be dropped anyway.
    Kind("hex", "[0-9a-f]{24,}+", 0, 24),
]


class CharacterClass(NamedTuple):
    """Unbroken strings of an alphabet, the bits per character above which they look random, and what is allowed still."""
    name: str
    pattern: str
    alphabet: str
    bits: float
    allowed: str = ""


WINDOW = 24
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Of random strings as long as one window, 1 to 3 in 100 are missed; of longer ones fewer.
CLASSES = [
    CharacterClass("random_hex", "[0-9A-F]{24,}+", "0123456789ABCDEF", 3.0),
    # Hexadecimal strings have kinds of their own; a short number may follow a word.
    CharacterClass("random_lower", "[a-z0-9]{24,}+", _LOWER + _DIGITS, 3.6, "[0-9a-f]*|[a-z]*[0-9]{0,4}"),
    CharacterClass("random_upper", "[A-Z0-9]{24,}+", _UPPER + _DIGITS, 3.5, "[0-9A-F]*"),
    CharacterClass("random_letters", "[A-Za-z]{24,}+", _UPPER + _LOWER, 3.75),
    CharacterClass("random", "[A-Za-z0-9+/_=-]{24,}+", _UPPER + _LOWER + _DIGITS + "+/_=-", 3.9),
]
#: Random-looking strings that are no secrets: paths of words, UUIDs, example keys.
ALLOWED = ["([a-z]+[/_-])+[0-9]*", "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", ".*EXAMPLE.*"]
#: A capital and one small letter, as joined words have them only in a few short words.
ODD_CASE = "(?!An|As|At|Be|By|Db|Do|Go|Id|If|In|Io|Ip|Is|It|Mc|My|No|Of|On|Or|Os|So|To|Ui|Up|Us|We)[A-Z][a-z](?![a-z])"

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _located(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of all matches that `keep` accepts, found by adding up the lengths of matches and of gaps."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.coalesce(keep(pair["match"]), F.lit(False)),
                                                F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, zero, step, lambda done: done["spans"])).otherwise(F.array().cast(SPANS))


def peak_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any `window` consecutive characters.

    With counts c, the entropy is log2(w) - sum(c * log2(c)) / w.  From one
    window to the next, only the counts of the characters that enter and leave
    change, and the sum changes by their terms alone.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    code = lambda at: F.when(at > 0, F.instr(F.lit(alphabet), F.substring(string, at, F.lit(1)))).otherwise(0)
    count = lambda counts, k: F.when(k > 0, F.get(counts, k - 1)).otherwise(0)
    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def step(done: Column, at: Column) -> Column:
        new, old = code(at), code(at - window)
        counts = done["counts"]
        entered, left = count(counts, new), count(counts, old)
        change = F.when(new == old, 0.0).otherwise(
            term(entered + 1) - term(entered) + F.when(old > 0, term(left - 1) - term(left)).otherwise(0.0))
        total = done["sum"] + change
        moved = F.when(new == old, counts).otherwise(F.transform(
            counts, lambda c, k: c + (k == new - 1).cast("int") - (k == old - 1).cast("int")))
        return F.struct(moved.alias("counts"), total.alias("sum"),
                        F.when(at >= window, F.least(done["least"], total)).otherwise(done["least"]).alias("least"))

    return F.aggregate(F.sequence(F.lit(1), F.length(string)), zero, step, lambda done: F.log2(F.lit(window)) - done["least"] / window)


def _long_enough(kind: Kind):
    part = (lambda match: match) if kind.group == 0 else (lambda match: F.regexp_extract(match, kind.pattern, kind.group))
    return lambda match: F.length(part(match)) >= kind.least


def like_words(string: Column) -> Column:
    """Whether a string has no digits and its capitals stand as in joined words."""
    one_case = ~string.rlike("[a-z]") | ~string.rlike("[A-Z]")
    odd = F.regexp_count(string, F.lit(ODD_CASE))
    return ~string.rlike("[0-9]") & (one_case | (string.rlike("[a-z]{5}") & (odd < F.floor(F.length(string) / WINDOW))))


def _random(kind: CharacterClass):
    allowed = "|".join(f"({x})" for x in [*ALLOWED, kind.allowed])
    return lambda match: F.when(match.rlike(f"^({allowed})$") | like_words(match), False).otherwise(
        peak_entropy(match, kind.alphabet) > kind.bits)


NAMES = [k.name for k in KINDS] + [c.name for c in CLASSES]


def secret_spans(text: Column) -> Column:
    """All spans in a text as an array of (start, kind, end), by start and then kind.

    Positions count code points, the end is exclusive, and `kind` is a place in
    NAMES.  Null and empty texts have no spans.  Spans of different kinds may
    overlap; those of one kind do not.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = [_located(text, k.pattern, i, _long_enough(k)) for i, k in enumerate(KINDS)]
    by_entropy = [_located(text, c.pattern, len(KINDS) + i, _random(c)) for i, c in enumerate(CLASSES)]
    return F.array_sort(F.concat(*known, *by_entropy))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(n) for n in NAMES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by a mark."""
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["out"]).otherwise(fresh).alias("out"))

    whole = F.aggregate(spans, zero, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans") -> DataFrame:
    """Every input row with the spans of secrets in its whole text added as an array column."""
    return docs.withColumn(spans_col, secret_spans(F.col(text_col)))


def secrets_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of secrets in known formats, a digest of these and a list of all."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")

    def count(kind: int) -> Column:  # a second parameter of the lambda would be the place in the array
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)]
    known = F.filter(spans, lambda s: s["kind"] < len(KINDS))
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(listing(known).cast("binary"), 256).alias("base_sha256"),
                                     listing(spans).alias("spans"))
