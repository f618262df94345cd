"""Exact ranks, running sums and quantiles without single-partition windows.

``Window.partitionBy(label).orderBy(...)`` sends a whole class to one task,
and a global ``Window.orderBy`` sends the whole table to one task. Instead the
rows are range-partitioned on (group, order) so every task holds a contiguous,
balanced slice of the total order (the range bounds are sampled on the full
key, so one dominant group is spread over many tasks). Each task numbers its
rows locally; a small table of per-(partition, group) counts or sums gives
each slice its offset. Its size is bounded by partitions + groups.

The numbered rows are written once and read back. Range bounds are sampled, so
a second run of the same shuffle may cut the order elsewhere; offsets and rows
must therefore come from one stored copy.

The order must be total (end it with a unique key) for repeatable ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _numbered(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    return cut_lineage(ordered.withColumn("_mid", mid).withColumns(
        {"_pid": F.shiftright("_mid", _LOCAL_BITS), "_loc": F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))}
    ).drop("_mid"))


def _slice_offsets(numbered: DataFrame, group_cols: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_first_loc")]
    aggs += [F.sum(expr).alias(f"_s_{name}") for name, expr in sums.items()]
    slices = numbered.groupBy("_pid", *group_cols).agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    for name in sums:
        slices = slices.withColumn(f"_o_{name}", F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)))
    return slices.drop("_n", *[f"_s_{n}" for n in sums])


def _join_slices(numbered: DataFrame, slices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cond = [numbered["_pid"] == slices["_pid"]] + [numbered[g].eqNullSafe(slices[g]) for g in group_cols]
    # One row per (task slice, group): bounded by partitions + groups.
    right = F.broadcast(slices) if not group_cols else slices
    joined = numbered.join(right, cond, "inner")
    return joined.drop(slices["_pid"], *[slices[g] for g in group_cols])


def ranked(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add the exact 1-based position of each row within its group.

    ``order`` is a list of sort expressions (``F.col("x").desc()`` etc.) that
    must end in a unique key so the order is total.
    """
    order = _cols(order)
    numbered = _numbered(df, group_cols, order)
    slices = _slice_offsets(numbered, group_cols, {})
    out = _join_slices(numbered, slices, group_cols)
    pos = F.col("_off") + (F.col("_loc") - F.col("_first_loc")) + F.lit(1)
    return out.withColumn(name, pos.cast("bigint")).drop("_pid", "_loc", "_off", "_first_loc")


def running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: dict[str, Column | str],
    group_cols: Sequence[str] = (),
    rank_name: str | None = None,
) -> DataFrame:
    """Add inclusive running sums (and optionally the rank) in ``order`` within each group.

    ``sums`` maps output names to numeric expressions. The local running sum
    is a window over one task slice, so no window holds more than a slice.
    """
    order = _cols(order)
    sums = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    base = df.withColumns({f"_v_{k}": v for k, v in sums.items()})
    numbered = _numbered(base, group_cols, order)
    slices = _slice_offsets(numbered, group_cols, {k: F.col(f"_v_{k}") for k in sums})
    out = _join_slices(numbered, slices, group_cols)
    local = Window.partitionBy("_pid", *group_cols).orderBy("_loc").rowsBetween(Window.unboundedPreceding, 0)
    adds = {k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(local) for k in sums}
    if rank_name:
        adds[rank_name] = (F.col("_off") + (F.col("_loc") - F.col("_first_loc")) + F.lit(1)).cast("bigint")
    out = out.withColumns(adds)
    drop = ["_pid", "_loc", "_off", "_first_loc"] + [f"_v_{k}" for k in sums] + [f"_o_{k}" for k in sums]
    return out.drop(*drop)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[float],
    group_cols: Sequence[str] = (),
    prob_name: str = "percentile",
) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    For each percent p, the value at 0-based position ``(n-1)*p/100`` of the ascending values, interpolated
    between neighbours (the usual "linear" rule). Values are first reduced to
    distinct values with counts, then located by running counts, so no task or
    aggregation buffer ever holds a whole group.
    Output: group columns, ``prob_name`` (p) and ``value``.
    """
    counts = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col))).groupBy(
        *group_cols, value_col
    ).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = running_sums(counts, [F.col(value_col).asc()], {"_cum": F.col("_cnt")}, group_cols)
    cum = cum.withColumn("_before", F.col("_cum") - F.col("_cnt"))
    totals = cum.groupBy(*group_cols).agg(F.max("_cum").alias("_total"))
    # One row per group total and requested percentile.
    targets = totals.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in percents])))
    targets = targets.withColumn("q", F.col("p") / 100.0)
    targets = targets.withColumns(
        {
            "_pos": (F.col("_total") - 1).cast("double") * F.col("q"),
        }
    ).withColumns({"_lo": F.floor("_pos").cast("bigint"), "_hi": F.ceil("_pos").cast("bigint")})
    targets = targets.withColumn("_frac", F.col("_pos") - F.col("_lo"))
    lo = targets.select(*group_cols, "p", "_frac", F.col("_lo").alias("_idx"), F.lit("lo").alias("_side"))
    hi = targets.select(*group_cols, "p", "_frac", F.col("_hi").alias("_idx"), F.lit("hi").alias("_side"))
    wanted = lo.unionByName(hi).select(
        *[F.col(g).alias(f"_w_{g}") for g in group_cols], "p", "_frac", "_idx", "_side"
    )
    # Groups x percents rows: small by construction (a handful of quantiles per group).
    cond = [F.col(g).eqNullSafe(F.col(f"_w_{g}")) for g in group_cols] + [
        F.col("_idx") >= F.col("_before"),
        F.col("_idx") < F.col("_cum"),
    ]
    located = cum.join(F.broadcast(wanted), cond, "inner").select(
        *group_cols, "p", "_frac", "_side", F.col(value_col).alias("_v")
    )
    res = located.groupBy(*group_cols, "p").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return res.select(
        *group_cols, F.col("p").alias(prob_name), value.cast("double").alias("value")
    )
