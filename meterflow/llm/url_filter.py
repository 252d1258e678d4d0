"""Allow or block URLs by a rule list, and by gradient-boosted trees where no rule fits.

The trees see only how a URL is written: its length, depth, share of digits,
entropy, parameters, the shape of its host, and how often URLs under its suffix
were blocked among all labelled ones. They are trained on a sample of the
labelled URLs of at most MAX_EACH rows of either label, those with the lowest
hashes.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import unused_name
from meterflow.operators.joins import bounded_broadcast

MAX_EACH = 20_000
ROUNDS = 10
DEPTH = 3
#: Labelled URLs' worth of belief in the overall rate when a suffix's own rate is taken.
PRIOR = 20

FEATURES = ("length", "host_length", "host_labels", "hyphens", "depth", "digits", "parameters", "entropy", "suffix_rate")


def host_of(url: Column) -> Column:
    """What stands between `://` and the path, query or fragment, A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the start of a path, such as example.com/de/."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features of a URL that follow from its text alone."""
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern, within: F.coalesce(F.regexp_count(within, F.lit(pattern)), F.lit(0)).cast("double")

    def share(character: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / length

    characters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return {
        "length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": count(r"\.", host) + 1,
        "hyphens": count("-", host),
        "depth": count("/[^/]", path),
        "digits": count("[0-9]", text) / length,
        "parameters": count("[?&][^&#]", text),
        "entropy": F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
    }


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_rates(known: DataFrame) -> tuple[DataFrame, float]:
    """(suffix, rate) for every suffix of the labelled URLs, and the rate over all of them, towards which the others lean."""
    suffixes = known.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("n"))
    blocked, n = suffixes.agg(F.sum("blocked"), F.sum("n")).first()
    usual = blocked / n if n else 0.0
    return suffixes.select("suffix", ((F.col("blocked") + PRIOR * usual) / (F.col("n") + PRIOR)).alias("rate")), usual


def judge(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], url: str = "url") -> tuple[DataFrame, str]:
    """Every row of pages with one more struct column, whose name is returned too: host, path, rule, score, verdict.

    labelled has the columns url and blocked (boolean); rows without a label
    are left out. The verdict is the rule's, or else block where the trees'
    score (probability that the URL is unwanted) is above one half. A null URL
    has an empty host and path and is scored like an empty one. When all labels
    agree, so do all scores.
    """
    name = unused_name(pages, "judged")
    known = labelled.where(F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("label"))
    known = known.withColumns({"host": host_of(F.col("url")), "order": F.xxhash64("url")})
    sample = known.where("label = 1").orderBy("order", "url").limit(MAX_EACH).union(known.where("label = 0").orderBy("order", "url").limit(MAX_EACH))
    sample = sample.withColumns({**lexical(F.col("url"), F.col("host"), path_of(F.col("url"))), "suffix": suffix_of(F.col("host"))}).coalesce(2).persist()
    blocked, n = sample.agg(F.sum("label"), F.count("*")).first()
    overall = (blocked or 0.0) / n if n else 0.0

    def with_vector(df: DataFrame, suffix: Column, features: dict[str, Column], into: str) -> DataFrame:
        key, rate = f"{into}_suffix", f"{into}_suffix_rate"
        df = df.withColumns({f"{into}_{k}": v for k, v in features.items()})
        df = df.join(rates.toDF(key, rate), suffix == F.col(key), "left").withColumn(rate, F.coalesce(rate, F.lit(usual)))
        inputs = [f"{into}_{k}" for k in FEATURES]
        return VectorAssembler(inputCols=inputs, outputCol=into).transform(df).drop(key, *inputs)

    host, path = host_of(F.col(url)), path_of(F.col(url))
    if 0 < overall < 1:
        rates, usual = suffix_rates(known)
        rates = bounded_broadcast(rates)
        weights = F.when(F.col("label") == 1, F.lit(0.5 / overall)).otherwise(F.lit(0.5 / (1 - overall)))
        train = with_vector(sample, F.col("suffix"), {k: F.col(k) for k in FEATURES[:-1]}, "vector").withColumn("weight", weights)
        trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=7)
        vector = f"{name}_vector"
        model = trees.fit(train).setFeaturesCol(vector).setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"{name}_odds")
        scored = model.transform(with_vector(pages, suffix_of(host), lexical(F.col(url), host, path), vector))
        score = vector_to_array(f"{name}_odds")[1]
    else:
        scored, score = pages, F.lit(float(overall))
    sample.unpersist()
    rule = rule_for(host, path, rules)
    by_rule = F.lit(None).cast("string")
    for one, verdict in rules.items():
        by_rule = F.when(F.col(f"{name}.rule") == one, F.lit(verdict)).otherwise(by_rule)
    found = scored.withColumn(name, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), score.alias("score")))
    verdict = F.coalesce(by_rule, F.when(F.col(f"{name}.score") > 0.5, "block").otherwise("allow"))
    return found.withColumn(name, F.struct(f"{name}.*", verdict.alias("verdict"))).select(*pages.columns, name), name
