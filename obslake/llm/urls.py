"""Verdicts on urls: a list of rules, and for urls that no rule fits a learned filter.

The filter is a logistic regression on hashed character n-grams of host and path, trained from a small
labelled table of urls.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and path, that fits: same host or a subdomain, and a path that begins
    like the rule's. Null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at = rule.find("/") if "/" in rule else len(rule)
        name, start = rule[:at], rule[at:]
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """``grams``: runs of 3 to 5 characters of the host, and of the path, each with its ends marked."""

    def runs(text: Column) -> Column:
        return F.flatten(F.transform(F.array(*map(F.lit, (3, 4, 5))), lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text) - n + 1)), lambda i: F.substring(text, i, n))))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat(F.lit("^"), "path", F.lit("$"))
    return urls.withColumn("grams", F.concat(F.transform(runs(host), lambda g: F.concat(F.lit("h"), g)), F.transform(runs(path), lambda g: F.concat(F.lit("p"), g))))


def train(labelled: DataFrame, each: int = 2000) -> PipelineModel | float:
    """Fit the filter to ``labelled`` (``host``, ``path``, ``verdict`` of allow or block).

    At most ``each`` distinct urls of either verdict are used, chosen by hash. With one verdict only, or none,
    the result is that constant chance of a block (0 for none).
    """
    rows = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64("host", "path"), "host", "path").limit(each) for k in (0.0, 1.0)]
    sample = _grams(chosen[0].unionByName(chosen[1]).coalesce(1)).cache()
    seen = {r[0] for r in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return max(seen, default=0.0)
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True), LogisticRegression(regParam=1e-3, maxIter=40)]
    model = Pipeline(stages=steps).fit(sample)
    sample.unpersist()
    return model


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", each: int = 2000) -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or
    block) and ``block_score``, the filter's chance of a block.

    The rule's verdict holds where one fits, else the filter's. ``labelled`` has ``host``, ``path`` and
    ``verdict``; without it the urls that the rules decide teach the filter. A null url has an empty host and
    path and is judged by the filter. Repeated rows come back repeated; other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for r in rules.items() for x in r])[F.col("rule")] if rules else F.lit(None).cast("string")
    urls = urls.withColumn("_rule_verdict", by_rule)
    model = train(labelled if labelled is not None else urls.filter("rule is not null").withColumn("verdict", F.col("_rule_verdict")), each)
    if isinstance(model, float):
        scored = urls.withColumn("block_score", F.lit(model))
    else:
        scored = model.transform(_grams(urls)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_rule_verdict", learned).alias("verdict"), "block_score")
