"""Allow or block pages by their address.

Rules decide for whole sites and parts of them. All other addresses are judged
by logistic regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlConfig:
    """The regression learns from ``sample`` labelled addresses at most, chosen by a hash of the address."""

    sample: int = 20_000
    gram: int = 3
    features: int = 1 << 14
    penalty: float = 1e-3


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and path, that fits host or a domain above it and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_letters(pages: DataFrame) -> DataFrame:
    letters = lambda x: F.split(F.concat(F.lit("^"), x, F.lit("$")), "")
    return pages.withColumns({"host_letters": letters(F.col("host")), "path_letters": letters(F.col("path"))})


def train_urls(labelled: DataFrame, config: UrlConfig = UrlConfig()) -> PipelineModel | None:
    """Fit on a small table of host, path and verdict (allow or block). No rows give no model."""
    rows = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).where("label is not null")
    rows = _with_letters(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(config.sample)).cache()
    if rows.isEmpty():
        return None
    stages = []
    for part in ("host", "path"):
        stages += [NGram(n=config.gram, inputCol=f"{part}_letters", outputCol=f"{part}_grams"),
                   HashingTF(numFeatures=config.features, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_features")]
    stages += [VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features"),
               LogisticRegression(regParam=config.penalty, maxIter=50)]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, config: UrlConfig = UrlConfig()) -> DataFrame:
    """Allow or block every page.

    pages: page_id and url; other columns are ignored. rules: verdict of each rule, such
    as ``{"example.com/de/": "block"}``; a few hundred at most, as each is part of the
    expression. labelled: host, path and verdict of some addresses.

    Returns page_id, host, path, rule (the one that decided, else null) and verdict. An
    address that is null or has no ``://`` has an empty host and path, fits no rule and
    is judged like any other. Without labelled addresses, what fits no rule is allowed.
    """
    pages = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = train_urls(labelled, config)
    learned = F.lit("allow")
    if model is not None:
        pages, learned = model.transform(_with_letters(pages)), F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    return pages.select("page_id", "host", "path", "rule", F.coalesce(decided, learned).alias("verdict"))
