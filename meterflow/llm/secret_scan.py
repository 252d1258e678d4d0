"""Find credentials in texts, with a random forest that removes false positives.

Candidates are long runs of the characters that keys are written in, and
whatever is assigned to a password, token, secret or key, however short and
with any signs in it. The forest judges each by its length, how often it changes
between small letters, capitals, digits and signs, how much of it consists of
dictionary words, the path it was found under, and its neighbouring words. The
dictionary holds the words of the corpus that at least one in COMMON documents
uses, so its size is bounded by COMMON times the distinct words of a mean
document. The forest is trained on labelled findings, of which at most
MAX_TRAINING, those with the lowest hashes, are used. It sees each of them in
known and in unknown surroundings, so that it can judge by shape alone where
path and words are new. All steps are DataFrame operations and MLlib on the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linking import written

NAMES = "(?i:password|passwd|pwd|token|secret|key)[\"'`]?"
#: What stands before an assigned value, once `single_blanks` has closed up its blanks.
LABEL = NAMES + r"[ \t]?[:=]{1,3}>?[ \t]?"
#: A quoted value reaches to the closing quote, a bare one to the next blank or quote, without punctuation at its end.
#: The short tests of what stands before spare most places the long one.
ASSIGNED = "|".join([
    *(f"(?<={quote})(?<={LABEL}{quote})[^{quote}\\r\\n]+(?={quote})" for quote in "\"'`"),
    rf"(?<=[:=>][ \t]?)(?<={LABEL})(?![:=>])[^\s\"'`]*[^\s\"'`.,;)\]}}]",
])
CANDIDATE = rf"(?<=[:=> \t\"'`])(?:{ASSIGNED})|(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{{16,}}"
#: Characters kept on either side of a candidate for its neighbouring words.
AROUND = 60
MAX_TRAINING = 20_000
#: Findings' worth of belief in the overall rate when a path's or word's own rate is taken.
PRIOR = 10
#: Parts of the training rows; a row's rates come from the other parts.
FOLDS = 5
COMMON = 10_000
TREES, DEPTH = 20, 6

SURROUNDINGS = {"path": "path_rate", "word_before": "before_rate", "word_after": "after_rate"}
FEATURES = ("length", "changes", "distinct", "coverage", "assigned", "quoted", "familiar", *SURROUNDINGS.values())


def single_blanks(text: Column) -> Column:
    """The text with at most one blank on either side of the sign between a label and its value."""
    return F.regexp_replace(text, rf"({NAMES}[ \t]?)[ \t]*+([:=]{{1,3}}>?[ \t]?)[ \t]*+", "$1$2")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(id, nth, path, candidate, before, after) for each candidate of each row; nth counts from 0 within a text."""
    docs = docs.select(F.col(key).alias("id"), F.col(path).cast("string").alias("path"), single_blanks(F.col(text)).alias("text")).where(F.col("text").rlike(CANDIDATE))
    cut = docs.select("id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split("text", CANDIDATE).alias("parts"))
    return cut.select("id", "path", "parts", F.posexplode("found").alias("nth", "candidate")).select(
        "id", "nth", "path", "candidate",
        F.right(F.get("parts", F.col("nth")), F.lit(AROUND)).alias("before"),
        F.left(F.get("parts", F.col("nth") + 1), F.lit(AROUND)).alias("after"),
    )


def words_of(text: Column) -> Column:
    """Runs of three small letters or more, after lower-casing."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))


def dictionary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word): the words that two documents, and one in COMMON of them, use."""
    least = max(2, docs.count() // COMMON)
    words = docs.select(F.explode(F.array_distinct(words_of(F.col(text)))).alias("word"))
    return words.groupBy("word").count().where(F.col("count") >= least).select("word")


def with_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with the share of their characters that dictionary words take."""
    runs = found.select("candidate").distinct().select("candidate", F.explode(words_of(F.col("candidate"))).alias("word"))
    covered = runs.join(F.broadcast(words), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "candidate", "left").withColumn("coverage", F.coalesce("covered", F.lit(0)) / F.length("candidate")).drop("covered")


def word_before(before: Column) -> Column:
    """The last word before a candidate, lower-cased, without the signs between."""
    return F.lower(F.regexp_extract(before, r"([A-Za-z0-9]+)[^A-Za-z0-9]*$", 1))


def word_after(after: Column) -> Column:
    return F.lower(F.regexp_extract(after, r"^[^A-Za-z0-9]*([A-Za-z0-9]+)", 1))


def described(found: DataFrame) -> DataFrame:
    """Candidates with the features that need no training."""
    shape = F.col("candidate")
    for kind, sign in (("[a-z]+", "~"), ("[A-Z]+", "^"), ("[0-9]+", "#"), (r"[+/_\-]+", "%")):
        shape = F.regexp_replace(shape, kind, sign)
    return found.withColumns({
        "length": F.length("candidate").cast("double"),
        "changes": (F.length(shape) - 1) / F.length("candidate"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
        "quoted": (F.col("before").rlike(r"[\"'`]$") & F.col("after").rlike(r"^[\"'`]")).cast("double"),
        "word_before": word_before(F.col("before")),
        "word_after": word_after(F.col("after")),
    })


def with_rates(found: DataFrame, train: DataFrame, overall: float) -> DataFrame:
    """Candidates with the share of true secrets among labelled findings of their path and neighbouring words.

    Where found has a fold, findings of that fold don't count. familiar is the
    number of the three that the labelled findings know.
    """
    folded = "fold" in found.columns
    found = found.withColumn("familiar", F.lit(0.0))
    for column, rate in SURROUNDINGS.items():
        # At most MAX_TRAINING rows.
        rates = train.groupBy(F.col(column).alias("value")).agg(
            F.sum("label").alias("secrets"), F.count("*").alias("n"),
            *[f(F.when(F.col("fold") == i, F.col("label"))).alias(f"{name}_{i}") for i in range(FOLDS) for name, f in (("secrets", F.sum), ("n", F.count))],
        )
        own = {name: F.coalesce(F.get(F.array(*[F.col(f"{name}_{i}") for i in range(FOLDS)]), F.col("fold")), F.lit(0)) if folded else F.lit(0) for name in ("secrets", "n")}
        secrets, n = (F.coalesce(F.col(name) - own[name], F.lit(0)) for name in ("secrets", "n"))
        kept = found.columns
        found = found.join(F.broadcast(rates), F.col(column).eqNullSafe(F.col("value")), "left").select(
            *[c for c in kept if c != "familiar"], (F.col("familiar") + (n > 0).cast("double")).alias("familiar"),
            ((secrets + PRIOR * overall) / (n + PRIOR)).alias(rate),
        )
    return found


def in_new_surroundings(train: DataFrame, overall: float) -> DataFrame:
    """Every training row three times: as it is, with unknown neighbouring words, and with an unknown path as well."""
    words = {"familiar": F.lit(0.0), "before_rate": F.lit(overall), "after_rate": F.lit(overall)}
    unknown = train.withColumns(words | {"path_rate": F.lit(overall)})
    known_path = train.withColumns(words | {"familiar": F.least("familiar", F.lit(1.0))})
    return train.unionByName(known_path).unionByName(unknown)


def scan(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", threshold: float = 0.5) -> DataFrame:
    """(key, nth, path, candidate, score, is_secret) for each candidate of each row of docs.

    labelled has the columns of `candidates` and secret (boolean); rows without
    a label are left out. score is the forest's probability; when all labels
    agree, so do all scores, and without any every candidate counts as a
    secret. Null and empty texts have no candidates; repeated rows are reported
    each time.
    """
    train = labelled.where(F.col("secret").isNotNull()).withColumn("label", F.col("secret").cast("double"))
    # Equal candidates share a fold, so that copies don't tell each other's labels.
    train = train.orderBy(F.xxhash64("id", "nth", "candidate"), "candidate").limit(MAX_TRAINING).withColumn("fold", F.pmod(F.xxhash64("candidate"), F.lit(FOLDS)).cast("int"))
    train = train.coalesce(2).persist()
    positive, n = train.agg(F.sum("label"), F.count("*")).first()
    overall = positive / n if n else 1.0
    found = candidates(docs, key, text, path)
    if 0 < overall < 1:
        words = written(dictionary(docs, text), "dictionary")
        train = described(with_coverage(train, words)).persist()
        found = described(with_coverage(written(found, "candidates"), words))
        pack = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
        forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7)
        rows = in_new_surroundings(with_rates(train, train, overall), overall)
        model = forest.fit(pack.transform(rows)).setPredictionCol("").setRawPredictionCol("")
        found = model.transform(pack.transform(with_rates(found, train, overall))).withColumn("score", vector_to_array("probability")[1])
    else:
        found = found.withColumn("score", F.lit(float(overall)))
    return found.select(F.col("id").alias(key), "nth", "path", "candidate", "score", (F.col("score") > threshold).alias("is_secret"))
