"""Calendar, date-gap and entity features.

Entity counts and fraud statistics are grouped aggregations joined back on
the entity value (null matching null). A hot value, such as a payroll
customer holding a tenth of all rows, is pre-aggregated map-side; the join
back relies on adaptive execution to split the skewed partition, since the
per-value table grows with the data and cannot be broadcast blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.session import cut_lineage


def time_features(df: DataFrame, date_col: str = roles.TRX_DATE, hour_col: str = roles.TRX_HOUR,
                  amount_col: str = "amount") -> DataFrame:
    """Day of week (Monday 0), day, month, year, night and weekend flags, log amount."""
    d = F.col(date_col)
    h = F.col(hour_col)
    a = F.col(amount_col).cast("double")
    night = F.when((h >= 0) & ((h <= 6) | (h >= 23)), F.lit(1)).otherwise(F.lit(0))
    weekend = F.when(F.weekday(d).isin(5, 6), F.lit(1)).otherwise(F.lit(0))
    return df.withColumns(
        {
            "dayofweek": F.weekday(d).cast("int"),
            "day": F.dayofmonth(d).cast("int"),
            "month": F.month(d).cast("int"),
            "year": F.year(d).cast("int"),
            "hour_clean": h.cast("bigint"),
            "is_night": night.cast("int"),
            "is_weekend": weekend.cast("int"),
            "amount_log": F.log1p(F.when(a < 0, F.lit(0.0)).otherwise(a)),
        }
    )


def days_before(anchor_date: str, value: str) -> F.Column:
    """Whole days from ``value`` up to midnight of ``anchor_date``, floored.

    Exact and zone-free: a value with a time of day after midnight counts one
    more day back, so midnight minus 10:00 the same day is -1.
    """
    v = F.col(value).cast("timestamp_ntz")
    vday = v.cast("date")
    has_time = (v != vday.cast("timestamp_ntz")).cast("int")
    return (F.datediff(F.col(anchor_date), vday) - has_time).cast("bigint")


def date_gap_long(df: DataFrame, key: str, date_cols: Sequence[str], anchor: str = roles.TRX_DATE) -> DataFrame:
    """One row per key and date column: year, month, day and days before the anchor date."""
    present = [c for c in date_cols if c in df.columns]
    stacked = df.select(
        key, anchor,
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("date_column"), F.col(c).cast("timestamp_ntz").alias("v")) for c in present
            ])
        ).alias("_d"),
    ).select(key, anchor, "_d.date_column", F.col("_d.v").alias("_v"))
    return stacked.select(
        key,
        "date_column",
        F.year("_v").cast("int").alias("year"),
        F.month("_v").cast("int").alias("month"),
        F.dayofmonth("_v").cast("int").alias("day"),
        days_before(anchor, "_v").alias("days_since"),
    )


def entity_long(df: DataFrame, keep: Sequence[str], entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Unpivot the entity columns: one row per input row and entity (value may be null)."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).cast("string").alias("value")) for e in entities])
        ).alias("_e"),
    ).select(*keep, "_e.entity", "_e.value")


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def entity_frequency(df: DataFrame, key: str = roles.KEY, split: str = "split",
                     entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Per key and entity: rows of the same split sharing the value (null is a value)."""
    long = entity_long(df, [key, split], entities)
    counts = long.groupBy(split, "entity", "value").agg(F.count(F.lit(1)).alias("freq"))
    return _null_safe_join(long, counts, [split, "entity", "value"], "left").select(key, "entity", split, "freq")


def entity_fraud_stats(train: DataFrame, label: str = roles.LABEL,
                       entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Per entity value in train: fraud count, total count and unsmoothed fraud rate."""
    long = entity_long(train, [label], entities)
    stats = long.groupBy("entity", "value").agg(
        F.sum(F.col(label)).cast("bigint").alias("fraud_count"), F.count(F.lit(1)).alias("total_count")
    )
    return stats.withColumn("fraud_rate", F.col("fraud_count").cast("double") / F.col("total_count"))


def attach_entity_stats(df: DataFrame, stats: DataFrame, key: str = roles.KEY, split: str = "split",
                        entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Per key and entity, the train statistics of the row's value; 0s when unseen."""
    long = entity_long(df, [key, split], entities)
    joined = _null_safe_join(long, stats, ["entity", "value"], "left")
    return joined.select(
        key, "entity", split,
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce("fraud_rate", F.lit(0.0)).cast("double").alias("fraud_rate"),
    )


# An entity value is hot if it holds more than one in so many rows; fewer than this many values of an entity are.
HOT_PARTS = 512


def entity_feature_table(df: DataFrame, key: str = roles.KEY, split: str = "split", label: str = roles.LABEL,
                         entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Wide per-transaction table: E_freq, E_fraud_count, E_total_count, E_fraud_rate for each entity.

    Statistics are fitted on the train split and applied to every split. One
    aggregate counts each entity value by split. The few hot values, whose number
    is bounded, are broadcast, so their rows stay where they are; all others are
    joined by value.
    """
    names = [r[0] for r in df.select(split).distinct().collect()]  # as many as there are splits
    long = entity_long(df, [key, split, label], entities)
    in_train = F.coalesce(F.col(split) == "train", F.lit(False))
    stats = cut_lineage(long.groupBy("entity", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(in_train).alias("total_count"),
        F.coalesce(F.sum(F.when(in_train, F.col(label))), F.lit(0)).cast("bigint").alias("fraud_count"),
        *[F.count_if(F.col(split).eqNullSafe(F.lit(name))).alias(f"freq_{i}") for i, name in enumerate(names)]))
    rows = (stats.agg(F.sum("rows")).first()[0] or 0) / max(len(entities), 1)
    is_hot = F.col("rows") * HOT_PARTS > F.lit(float(rows))
    hot, others = F.broadcast(stats.where(is_hot)), stats.where(~is_hot)
    # A row's value is either hot or not: each join finds the rows that the other leaves.
    marked = _null_safe_join(long, hot.select("entity", "value", F.lit(True).alias("is_hot")), ["entity", "value"], "left")
    joined = _null_safe_join(marked.where("is_hot"), hot, ["entity", "value"], "inner").unionByName(
        _null_safe_join(marked.where("is_hot is null"), others, ["entity", "value"], "inner"))
    freq = F.coalesce(*[F.when(F.col(split).eqNullSafe(F.lit(name)), F.col(f"freq_{i}")) for i, name in enumerate(names)]) \
        if names else F.lit(0)
    rate = F.coalesce(F.try_divide(F.col("fraud_count").cast("double"), F.col("total_count")), F.lit(0.0))
    found = {"freq": freq, "fraud_count": F.col("fraud_count"), "total_count": F.col("total_count"), "fraud_rate": rate}
    # One row an entity and transaction; each output column picks its own.
    return joined.groupBy(key, split, label).agg(*[
        F.max(F.when(F.col("entity") == e, value)).alias(f"{e}_{name}") for e in entities for name, value in found.items()])


def customer_profile(df: DataFrame, label: str = roles.LABEL, ts: str = "trx_dt") -> DataFrame:
    """Per customer: transactions, frauds, distinct linked parties, first and last activity."""
    return (
        df.where(F.col("customer_no").isNotNull())
        .groupBy("customer_no")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col(label) == 1).alias("frauds"),
            F.count_distinct("account_no").alias("distinct_accounts"),
            F.count_distinct("device_hash_no").alias("distinct_devices"),
            F.count_distinct("connection_ip_no").alias("distinct_ips"),
            F.count_distinct("phone_cell_no").alias("distinct_phones"),
            F.count_distinct("email_line").alias("distinct_emails"),
            F.count_distinct("destination_account_no").alias("distinct_destinations"),
            F.min(ts).alias("first_trx_dt"),
            F.max(ts).alias("last_trx_dt"),
        )
    )
