"""Train/validation/test splits, rebalancing, downsampling and permutations.

Splits are a ``split`` column on one table rather than three tables. Class
counts are tiny aggregates (one row per class and split) and are the only
values brought to the driver; positions inside a class come from
:func:`fraudlens.operators.ranking.ranked`, so no class is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.functions.draws import uniform
from fraudlens.operators.ranking import ranked


def _class_counts(df: DataFrame, label: str = roles.LABEL, by: str | None = None) -> dict:
    keys = [by, label] if by else [label]
    rows = df.groupBy(*keys).count().collect()
    if by:
        return {(r[by], r[label]): r["count"] for r in rows}
    return {r[label]: r["count"] for r in rows}


def temporal_split(
    df: DataFrame,
    date_col: str = roles.TRX_DATE,
    seq: str = roles.SEQ,
    label: str = roles.LABEL,
    train_frac: float = 0.70,
    val_frac: float = 0.15,
) -> DataFrame:
    """Within each class, the earliest ``int(train_frac*n)`` rows train, the next
    ``int(val_frac*n)`` validate, the rest test; null dates sort last.

    Quotas use binary floating point, as the fractions are given, so a class
    of 90 rows splits 62/13/15. Adds ``rank_in_class`` and ``split``.
    """
    order = [F.col(date_col).asc_nulls_last(), F.col(seq).asc()]
    out = ranked(df, order, [label], "rank_in_class")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    n_train = F.floor(F.lit(train_frac) * F.col("_n").cast("double"))
    n_val = F.floor(F.lit(val_frac) * F.col("_n").cast("double"))
    counts = counts.select(label, n_train.alias("_ntr"), (n_train + n_val).alias("_nv"))
    # One row per class: a broadcast of known, tiny size.
    out = out.join(F.broadcast(counts), on=label, how="inner")
    split = (
        F.when(F.col("rank_in_class") <= F.col("_ntr"), F.lit("train"))
        .when(F.col("rank_in_class") <= F.col("_nv"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return out.withColumn("split", split).drop("_ntr", "_nv")


def _largest_remainder(total: int, counts: dict) -> dict:
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * v / n for k, v in counts.items()}
    quota = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(quota.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[k] += 1
    return quota


def stratified_random_split(
    df: DataFrame,
    key: str = roles.KEY,
    label: str = roles.LABEL,
    test_frac: float = 0.2,
    val_frac: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Random stratified split: ``ceil(test_frac*n)`` rows to test, then
    ``ceil(val_frac/(1-test_frac)*m)`` of the remaining m to validation.

    Each hold-out is shared among classes in proportion to the class counts
    of its source (floors, then largest remainders). Rows inside a class are
    taken in the order of a seeded hash draw, so the split is repeatable.
    """
    counts = _class_counts(df, label)
    n = sum(counts.values())
    n_test = math.ceil(test_frac * n)
    test_q = _largest_remainder(n_test, counts)
    rest = {k: counts[k] - test_q[k] for k in counts}
    m = sum(rest.values())
    val_q = _largest_remainder(math.ceil(val_frac / (1.0 - test_frac) * m), rest)
    quotas = df.sparkSession.createDataFrame(
        [(int(k), int(test_q[k]), int(test_q[k] + val_q[k])) for k in counts],
        f"{label} int, _nt bigint, _ntv bigint",
    )
    draw = uniform(f"split:{seed}", key)
    out = ranked(df.withColumn("_u", draw), [F.col("_u").asc(), F.col(key).asc()], [label], "_r")
    out = out.join(F.broadcast(quotas), on=label, how="inner")
    split = (
        F.when(F.col("_r") <= F.col("_nt"), F.lit("test"))
        .when(F.col("_r") <= F.col("_ntv"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return out.withColumn("split", split).drop("_u", "_r", "_nt", "_ntv")


def split_rebalance(
    df: DataFrame,
    key: str = roles.KEY,
    label: str = roles.LABEL,
    seed: int = 42,
) -> DataFrame:
    """Re-deal splits at random when some split has no positive but at least 3 exist.

    Positives: train ``max(1, p//3)``, validation ``max(1, (p-train)//2)``, test
    the rest. Negatives: ``int(0.7N)``, ``int(0.15N)``, the rest. Otherwise the
    input is returned unchanged.
    """
    counts = _class_counts(df, label, by="split")
    p = sum(v for (s, lab), v in counts.items() if lab == 1)
    per_split = {s: counts.get((s, 1), 0) for s in roles.SPLITS}
    if p < 3 or all(v > 0 for v in per_split.values()):
        return df
    neg = sum(v for (s, lab), v in counts.items() if lab == 0)
    p_train = max(1, p // 3)
    p_val = max(1, (p - p_train) // 2)
    n_train = int(0.7 * neg)
    n_val = int(0.15 * neg)
    quotas = df.sparkSession.createDataFrame(
        [(1, p_train, p_train + p_val), (0, n_train, n_train + n_val)], f"{label} int, _ntr bigint, _nv bigint"
    )
    draw = uniform(f"rebalance:{seed}", key)
    out = ranked(df.drop("split").withColumn("_u", draw), [F.col("_u").asc(), F.col(key).asc()], [label], "_r")
    out = out.join(F.broadcast(quotas), on=label, how="inner")
    split = (
        F.when(F.col("_r") <= F.col("_ntr"), F.lit("train"))
        .when(F.col("_r") <= F.col("_nv"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return out.withColumn("split", split).drop("_u", "_r", "_ntr", "_nv")


def negative_downsample(
    train: DataFrame,
    key: str = roles.KEY,
    label: str = roles.LABEL,
    target_rate: float | None = 0.02,
    cap: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Keep every positive and ``min(int(pos*(1-r)/r), cap, neg)`` random negatives.

    Returns the input unchanged when ``r`` is unset or outside (0, 0.5), a
    class is empty, or the quota is 0.
    """
    if target_rate is None or not (0.0 < target_rate < 0.5):
        return train
    counts = _class_counts(train, label)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if pos == 0 or neg == 0:
        return train
    quota = int(pos * (1.0 - target_rate) / target_rate)
    if cap is not None:
        quota = min(quota, int(cap))
    quota = min(quota, neg)
    if quota <= 0:
        return train
    draw = uniform(f"downsample:{seed}", key)
    negs = ranked(train.where(F.col(label) == 0).withColumn("_u", draw), [F.col("_u").asc(), F.col(key).asc()],
                  (), "_r")
    kept = negs.where(F.col("_r") <= quota).drop("_u", "_r")
    return train.where(F.col(label) == 1).unionByName(kept)


def row_permutation(df: DataFrame, key: str = roles.KEY, seed: int = 42, name: str = "position") -> DataFrame:
    """A repeatable random permutation 1..n of the rows, independent of partitioning."""
    draw = uniform(f"permutation:{seed}", key)
    return ranked(df.withColumn("_u", draw), [F.col("_u").asc(), F.col(key).asc()], (), name).drop("_u")


def class_balance(df: DataFrame, label: str = roles.LABEL, split: str = "split") -> DataFrame:
    """Rows, positives, negatives and positive rate per split and overall ('all')."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]
    per = df.groupBy(split).agg(*aggs)
    names = df.sparkSession.createDataFrame([(s,) for s in roles.SPLITS], f"{split} string")
    # Every split appears, with zero rows when it is empty.
    per = names.join(per, split, "full").fillna(0, ["rows", "positives", "negatives"])
    total = df.agg(*aggs).select(F.lit("all").alias(split), "rows", "positives", "negatives")
    out = per.unionByName(total)
    return out.withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("rows")))
