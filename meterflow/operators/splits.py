"""Reproducible train/test splits keyed on a row id.

Membership is a function of `md5('<seed>:<key>')`, so it does not change with
partitioning, reruns or cluster size, and rows sharing a key share a side.

Exact-size splits never rank all rows in one task. The ids are spread over
hash buckets (the first hex digits of the hash); a small per-bucket count table
shows which bucket the size boundary falls in, and only that bucket's ids are
ranked. Buckets hold about n / 65,536 ids each, whatever the data size. What
comes out is the last test key; every row is then labelled by one comparison
with it, so a table with repeated keys is not joined to its ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import as_column

TRAIN, TEST = "train", "test"
# Hex digits of the hash used as a bucket: 16**4 = 65,536 buckets.
BUCKET_DIGITS = 4


def key_hash(key: str | Column, seed: int) -> Column:
    """Lower-case hex md5 of '<seed>:<key>'; the same value in Spark SQL and DuckDB."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))


def hash_threshold(fraction: float) -> str:
    """Eight hex digits: the hash prefix below which a row falls in the first `fraction`."""
    return format(min(int(round(fraction * 2**32)), 2**32 - 1), "08x")


def keyed_random_split(
    df: DataFrame, key: str = "trip_id", test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split` ('train' / 'test'): about `test_fraction` of keys go to test.

    A key is in test when the first eight hex digits of its hash are below
    `test_fraction * 2**32`. Each key's side is independent of every other
    row, so the split needs no shuffle.
    """
    prefix = F.substring(key_hash(key, seed), 1, 8)
    side = F.when(prefix < F.lit(hash_threshold(test_fraction)), F.lit(TEST)).otherwise(F.lit(TRAIN))
    return df.withColumn("split", side)


def holdout_size(n: int, test_fraction: float) -> int:
    """Test rows of an exact split: ceil(test_fraction * n), computed without float drift."""
    f = Fraction(str(test_fraction))
    return -((-n * f.numerator) // f.denominator)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Equi-join on `cols` where NULL matches NULL (a NULL class is a stratum like any other)."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_right_{c}" for c in cols])


def last_test_keys(ids: DataFrame, key: str, strata: Sequence[str], quota_of, seed: int) -> DataFrame:
    """Where each stratum's test quota ends in (hash, key) order: one row per stratum with that pair as `_last`.

    `ids` holds one row per key. `quota_of` receives the number of ids per
    stratum (read off the bucket-count table) and returns each stratum's test
    count. A stratum without test keys has no row.
    """
    hashed = ids.select(key, *strata, key_hash(key, seed).alias("_h")).withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    counts = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()

    by_stratum: dict[tuple, list[tuple[str, int]]] = {}
    for row in counts:
        by_stratum.setdefault(tuple(row[s] for s in strata), []).append((row["_b"], row["_n"]))
    quota = quota_of({s: sum(n for _, n in buckets) for s, buckets in by_stratum.items()})

    boundary: list[tuple] = []
    for stratum, buckets in by_stratum.items():
        need, seen = quota.get(stratum, 0), 0
        for bucket, n in sorted(buckets):
            if seen < need <= seen + n:
                boundary.append((*stratum, bucket, need - seen))
            seen += n

    bounds = ids.sparkSession.createDataFrame(boundary, ids.select(*strata).schema.add("_bb", "string").add("_take", "long"))
    # Naming the boundary buckets lets the filter reach the scan, below whatever made the keys distinct.
    edge = hashed.where(F.col("_b").isin(sorted({b[-2] for b in boundary})))
    # One row per stratum: small by construction, so the broadcast has a proven bound.
    edge = _join_on(edge, F.broadcast(bounds), strata, "inner").where(F.col("_b") == F.col("_bb"))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_h", key))
    last = edge.withColumn("_r", rank).where(F.col("_r") == F.col("_take")).select(*strata, F.struct("_h", key).alias("_last"))
    return ids.sparkSession.createDataFrame(last.collect(), last.schema)


def hash_order(key: str, seed: int) -> Column:
    """What `last_test_keys` orders by, for comparison with `_last`."""
    return F.struct(key_hash(key, seed).alias("_h"), F.col(key))


def apply_split(rows: DataFrame, key: str, strata: Sequence[str], last: DataFrame, seed: int) -> DataFrame:
    """Add `split` to every row (repeats included) by one comparison with its stratum's last test key."""
    in_test = hash_order(key, seed) <= F.col("_last")
    side = F.when(in_test, F.lit(TEST)).otherwise(F.lit(TRAIN))
    return _join_on(rows, F.broadcast(last), strata, "left").withColumn("split", side).drop("_last")


def exact_split(df: DataFrame, key: str = "trip_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per distinct key with `split`: exactly ceil(test_fraction * n) keys in test.

    The test keys are the first ones in seeded hash order, so the choice is
    pseudo-random, repeatable and independent of partitioning.
    """
    return label_exact_split(df.select(key).dropDuplicates([key]), key, test_fraction, seed)


def label_exact_split(rows: DataFrame, key: str = "trip_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """`rows` with `split` by the exact split of their distinct keys; repeats of a key share a side."""
    ids = rows.select(key).dropDuplicates([key]).withColumn("_all", F.lit(0))
    last = last_test_keys(
        ids, key, ["_all"], lambda sizes: {s: holdout_size(n, test_fraction) for s, n in sizes.items()}, seed
    )
    return apply_split(rows.withColumn("_all", F.lit(0)), key, ["_all"], last, seed).drop("_all")


def stratified_quotas(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Per-class test counts: train gets floor shares of n - ceil(f n), leftovers by largest remainder.

    Ties in the remainder go to the lower class label; every id not given a
    train place is a test id.
    """
    n = sum(class_counts.values())
    train_total = n - holdout_size(n, test_fraction)
    labels = sorted(class_counts)
    train = {c: (train_total * class_counts[c]) // n for c in labels} if n else {}
    left = train_total - sum(train.values())
    by_remainder = sorted(labels, key=lambda c: (-((train_total * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        train[c] += 1
    return {c: class_counts[c] - train[c] for c in labels}


def stratified_split(
    df: DataFrame, key: str = "trip_id", label: str = "fare_class", test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row per distinct key with its `label` and `split`, class proportions preserved exactly."""
    return label_stratified_split(df.select(key, label).dropDuplicates([key]), key, label, test_fraction, seed)


def label_stratified_split(
    rows: DataFrame, key: str = "trip_id", label: str = "fare_class", test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """`rows` with `split` by the stratified exact split of their distinct keys; repeats share a side."""
    ids = rows.select(key, label).dropDuplicates([key])

    def quotas(sizes: dict) -> dict:
        per_class = stratified_quotas({s[0]: n for s, n in sizes.items()}, test_fraction)
        return {(c,): q for c, q in per_class.items()}

    return apply_split(rows, key, [label], last_test_keys(ids, key, [label], quotas, seed), seed)


def whole_keys(keys: dict[int, int], rows: int, test_fraction: float) -> tuple[dict[int, int], int]:
    """How many keys of each number of copies fill a test set of `rows` rows, and the rows that whole keys can't fill.

    `keys` maps a number of copies to how many keys have it. Every number of
    copies gives its share; the rest is filled with the largest keys that fit,
    and then by exchanging keys until the rows come out even.
    """
    taken = {c: holdout_size(n, test_fraction) - (n > 0) for c, n in keys.items()}
    lacking = rows - sum(c * t for c, t in taken.items())
    for c in sorted(keys, reverse=True):
        more = min(lacking // c, keys[c] - taken[c])
        taken[c], lacking = taken[c] + more, lacking - c * more
    # Breadth-first over the rows still lacking: one more key of c copies, or one fewer.
    seen, turn = {lacking: taken}, [lacking]
    while turn and 0 not in seen:
        turn = [
            left
            for before in turn
            for c in keys
            for by in (1, -1)
            if (left := before - by * c) not in seen
            and abs(left) <= lacking + max(keys)
            and 0 <= seen[before][c] + by <= keys[c]
            and seen.setdefault(left, seen[before] | {c: seen[before][c] + by})
        ]
    return (seen[0], 0) if 0 in seen else (taken, lacking)


def label_exact_rows(
    rows: DataFrame, key: str = "trip_id", label: str | None = None, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """`rows` with `split`: exactly ceil(test_fraction * n) of the n rows in test, by class if `label` is given.

    Rows that share a key are copies and share a side. Only where whole keys
    can't fill a class's test set exactly is one key divided. Copies are counted
    before the shuffle and written out again at the end, so a record delivered
    very often is one row in between.
    """
    stratum = label or "_all"
    every = rows if label else rows.withColumn("_all", F.lit(0))
    counted = every.groupBy(key).agg(*[F.first(c).alias(c) for c in every.columns if c != key], F.count(F.lit(1)).alias("_copies"))
    divided: list[tuple] = []

    def quotas(sizes: dict) -> dict:
        classes: dict = {}
        for (c, copies), n in sizes.items():
            classes.setdefault(c, {})[copies] = n
        totals = {c: sum(copies * n for copies, n in keys.items()) for c, keys in classes.items()}
        wanted = stratified_quotas(totals, test_fraction) if label else {c: holdout_size(n, test_fraction) for c, n in totals.items()}
        out = {}
        for c, keys in classes.items():
            taken, lacking = whole_keys(keys, wanted[c], test_fraction)
            if lacking:
                copies = min(k for k in keys if taken[k] < keys[k])
                taken = taken | {copies: taken[copies] + 1}
                divided.append((c, copies, lacking))
            out |= {(c, copies): n for copies, n in taken.items()}
        return out

    strata = [stratum, "_copies"]
    last = last_test_keys(counted, key, strata, quotas, seed)
    parts = rows.sparkSession.createDataFrame(divided, counted.select(*strata).schema.add("_part", "long"))
    placed = _join_on(counted, F.broadcast(_join_on(last, parts, strata, "left")), strata, "left")
    order = hash_order(key, seed)
    in_test = (
        F.when(order < F.col("_last"), F.col("_copies"))
        .when(order == F.col("_last"), F.coalesce("_part", "_copies"))
        .otherwise(F.lit(0))
        .cast("int")
    )
    sides = F.concat(F.array_repeat(F.lit(TEST), in_test), F.array_repeat(F.lit(TRAIN), F.col("_copies").cast("int") - in_test))
    return placed.select(*rows.columns, F.explode(sides).alias("split"))
