"""Allow or block pages by their URL: a rule list first, a learned model for the rest.

The model is a gradient-boosted tree ensemble over what the URL looks like:
length, depth, share of digits, character entropy, number of parameters and
how often labelled URLs of the same top-level suffix were blocked.  Training
and prediction run inside Spark; no page leaves the executors.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialise
from tessera.sources.tables import read_table

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens", "suffix_blocked"]


class Rule(NamedTuple):
    """Applies to a host with all its subdomains, for paths that start with `path`."""
    verdict: str
    host: str
    path: str


#: Rules of the page report; the longest one that fits a page decides.
PAGE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query, fragment or end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The rule that decides, as a struct of rule and verdict; null where none fits."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None))


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of columns url, host and path; a null url counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda char: (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size
    chars = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": _count(F.col("path"), "/").cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(chars, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))),
        "parameters": _count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "=").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "hyphens": _count(F.col("host"), "-").cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, *, id_col: str = "page_id",
               url_col: str = "url", trees: int = 10, depth: int = 4) -> DataFrame:
    """One row per page: id, host, path, the deciding rule or null, and the verdict.

    `labelled` holds training URLs: url and verdict ("allow" or "block").  By
    default the pages on which a rule decides are the labelled ones.  With
    labels of one kind only, that verdict holds for all other pages; with none
    at all they are allowed.  A null url, or one without ://, has an empty host
    and path.  Repeated rows are judged alike; other columns are not read.
    """
    def parts(urls: DataFrame) -> DataFrame:
        return lexical_features(urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))

    judged = parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")))
    judged = judged.withColumn("decided", longest_rule(rules, F.col("host"), F.col("path")))
    examples = (judged.where("decided is not null").withColumn("verdict", F.col("decided.verdict")) if labelled is None
                else parts(labelled.select("url", "verdict")))
    examples = materialise(examples.withColumn("label", (F.col("verdict") == "block").cast("double")), "labelled-urls")
    kinds = {row.label for row in examples.select("label").distinct().collect()}

    def report(urls: DataFrame, learned: Column) -> DataFrame:
        return urls.select(F.col("id").alias(id_col), "host", "path", F.col("decided.rule").alias("rule"),
                           F.coalesce("decided.verdict", learned).alias("verdict"))

    if len(kinds) < 2:
        return report(judged, F.lit("block" if kinds == {1.0} else "allow"))

    # A suffix seen in few labelled URLs stays near one half.
    suffixes = examples.groupBy("suffix").agg(((F.sum("label") + 5) / (F.count("*") + 10)).alias("suffix_blocked"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def featured(urls: DataFrame) -> DataFrame:
        return vector.transform(urls.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"]))

    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(featured(examples).select("features", "label"))
    return report(model.transform(featured(judged)), F.when(F.col("prediction") == 1.0, "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, source_dir, "pages"), PAGE_RULES)
