"""How far the inputs of a deployed model have moved from its training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ranking import running_sums
from fraudlens.session import cut_lineage

# Shares below this are raised to it, so that a group seen on one side only gives a finite index.
LEAST_SHARE = 0.0001
PARTS = 10


def _counted(df: DataFrame, columns: Sequence[str], period: str, cast: str) -> DataFrame:
    """Rows per period, feature and exact value; NaN becomes null."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature_name"), F.col(f"`{c}`").cast(cast).alias("value"))
                                for c in columns]))
    long = df.select(F.col(period).alias("period"), cells.alias("c")).select("period", "c.*")
    if cast == "double":
        long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return long.groupBy("period", "feature_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _numeric_groups(counts: DataFrame) -> DataFrame:
    """Values replaced by how many of the baseline's tenths lie below them; features without baseline values go."""
    known = counts.where("period is null and value is not null")
    summed = running_sums(known, [F.col("value").asc()], {"upto": "n"}, ("feature_name",))
    total = summed.groupBy("feature_name").agg(F.max("upto").alias("total"))
    # One row per feature.
    reached = summed.join(F.broadcast(total), "feature_name")
    bounds = reached.groupBy("feature_name").agg(F.array(*[
        F.min(F.when(F.col("upto") * PARTS >= i * F.col("total"), F.col("value"))) for i in range(1, PARTS)]).alias("bounds"))
    below = F.size(F.filter("bounds", lambda b: b < F.col("value"))).cast("string")
    return counts.join(F.broadcast(bounds), "feature_name").select(
        "period", "feature_name", F.when(F.col("value").isNotNull(), below).alias("value"), "n")


def stability_index(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], period: str) -> DataFrame:
    """Population stability index of each feature in each period against the rows whose ``period`` is null.

    Numbers are grouped by the baseline's tenths, categories by exact value; nulls
    are a group of their own. Returns ``period``, ``feature_name``, ``rows``,
    ``null_share`` and ``psi``, which is 0 for equal distributions and never negative.
    """
    counts = _numeric_groups(cut_lineage(_counted(df, numeric, period, "double")))
    if categorical:
        counts = counts.unionByName(_counted(df, categorical, period, "string"))
    groups = cut_lineage(counts.groupBy("period", "feature_name", F.col("value").alias("part")).agg(F.sum("n").alias("n")))
    before, after = groups.where("period is null").drop("period"), groups.where("period is not null")
    sizes = after.groupBy("period", "feature_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("part").isNull(), F.col("n")).otherwise(0)).alias("nulls"))
    base_rows = before.groupBy("feature_name").agg(F.sum("n").alias("base_rows"))
    # Every period meets all groups of the baseline, also those that it has no rows in.
    expected = sizes.select("period", "feature_name").join(before, "feature_name").select(
        "period", "feature_name", "part", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("base"))
    both = after.withColumn("base", F.lit(0).cast("bigint")).unionByName(expected).groupBy(
        "period", "feature_name", "part").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    p = F.greatest(F.lit(LEAST_SHARE), F.col("n") / F.col("rows"))
    q = F.greatest(F.lit(LEAST_SHARE), F.col("base") / F.col("base_rows"))
    # One row per period and feature, and one per feature.
    shares = both.join(F.broadcast(sizes), ["period", "feature_name"]).join(F.broadcast(base_rows), "feature_name")
    return shares.groupBy("period", "feature_name").agg(
        F.first("rows").alias("rows"), (F.first("nulls") / F.first("rows")).alias("null_share"),
        F.sum((p - q) * F.log(p / q)).alias("psi"))
