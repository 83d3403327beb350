"""Allow or block URLs by rules, and where no rule fits by a model of host and path.

The model is a logistic regression on hashed character sequences of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BUCKETS = 2**16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null and for text without "://"."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def first_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of `rules` that fits, or null.

    A rule is a host, followed from its first slash on by the start of a path.
    It fits that host and its subdomains.
    """
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(same_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sequences(text: Column, mark: str) -> Column:
    """All character sequences of LENGTHS in `text`, each behind `mark`."""
    parts = []
    for n in LENGTHS:
        last = F.char_length(text) - n + 1
        places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(places, _cut(text, mark, n)))
    return F.concat(*parts)


def _cut(text: Column, mark: str, n: int):
    return lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))


def _with_terms(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add `terms`, the sequences of host and path; the ends of both count as a character."""
    framed = [F.concat(F.lit("^"), part, F.lit("$")) for part in (host, path)]
    return urls.withColumn("terms", F.concat(_sequences(framed[0], "h"), _sequences(framed[1], "p")))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the model to labelled URLs (url string, blocked boolean).

    Rows without url or label teach nothing.  None unless there are URLs of both labels.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    if rows.select("blocked").distinct().count() < 2:
        return None
    terms = _with_terms(rows, *host_and_path(F.col("url"))).select("terms", F.col("blocked").cast("double").alias("label"))
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
    ).fit(terms)


def judge_urls(pages: DataFrame, model: PipelineModel | None, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict and score.

    The longest fitting rule gives the verdict, and of a rule in both lists
    blocking; without one the model does, from a `score` (the chance of "block")
    of a half on.  Without a model such URLs are allowed, with a null score.  A URL
    without host and path is judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", first_rule(F.col("host"), F.col("path"), [*allow, *block]))
    if model:
        scored = model.transform(_with_terms(rows, F.col("host"), F.col("path")))
        rows = scored.withColumn("score", F.element_at(vector_to_array("probability"), 2))
    else:
        rows = rows.withColumn("score", F.lit(None).cast("double"))
    verdict = (
        F.when(F.col("rule").isin(list(block)), "block")
        .when(F.col("rule").isNotNull(), "allow")
        .when(F.col("score") >= 0.5, "block")
        .otherwise("allow")
    )
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
