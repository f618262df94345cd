"""What was known about a customer, account or device at the moment of each transaction.

Each question is a running sum over events in time order: a transaction adds itself
when it happens, or when its fraud is found out, and takes itself out when a time
window has passed. Running sums are cut into slices of the time range, so a value
that holds a large part of all rows is still shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.operators.features import entity_long
from fraudlens.operators.ranking import running_sums

VELOCITY_ENTITIES = {"customer_no": "destination_account_no", "device_hash_no": "destination_account_no",
                     "destination_account_no": "customer_no"}
WINDOW_HOURS = (1, 24, 168)


def exact_dollars(amount: Column) -> Column:
    """An amount whose sums don't depend on their order; null, NaN and 10^20 or more count 0."""
    usable = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < 1e20)
    return F.when(usable, amount).otherwise(0.0).cast("decimal(28,6)")


def fraud_history(df: DataFrame, key: str = roles.KEY, at: str = "trx_dt", known_at: str = "known_at",
                  entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Earlier transactions and known frauds of each entity value, per transaction and entity.

    ``known_at`` is when a transaction was found to be a fraud, null if it never was.
    Only what lies strictly before ``at`` counts. Null is one shared value; rows
    without a time get nulls and count nowhere.
    """
    long = entity_long(df, [key, at, known_at], entities)
    timed = long.where(F.col(at).isNotNull())

    def event(when: Column, turn: int, earlier: int, frauds: int) -> Column:
        return F.struct(when.alias("when"), F.lit(turn).alias("turn"), F.lit(earlier).alias("earlier"),
                        F.lit(frauds).alias("frauds"))

    # At equal times the question (turn 0) comes before what happens then.
    asked = event(F.col(at), 0, 0, 0)
    happened = event(F.col(at), 1, 1, 0)
    found_out = F.when(F.col(known_at).isNotNull(), event(F.greatest(at, known_at), 1, 0, 1))
    events = timed.select(key, "entity", "value", F.explode(F.array_compact(F.array(asked, happened, found_out))).alias("e"))
    summed = running_sums(events.select(key, "entity", "value", "e.*"), [F.col("when").asc(), F.col("turn").asc()],
                          {"earlier_count": "earlier", "known_frauds": "frauds"}, ("entity", "value"))
    known = summed.where("turn = 0").select(key, "entity", F.col("earlier_count").cast("bigint").alias("earlier_count"),
                                            F.col("known_frauds").cast("bigint").alias("known_frauds"))
    rate = F.coalesce(F.try_divide(F.col("known_frauds").cast("double"), F.col("earlier_count")), F.lit(0.0))
    none = F.lit(None)
    untimed = long.where(F.col(at).isNull()).select(
        key, "entity", none.cast("bigint").alias("earlier_count"), none.cast("bigint").alias("known_frauds"),
        none.cast("double").alias("known_fraud_rate"))
    return known.withColumn("known_fraud_rate", rate).unionByName(untimed)


def velocity(df: DataFrame, key: str = roles.KEY, at: str = "trx_dt", usd: str = "usd",
             hours: Sequence[int] = WINDOW_HOURS) -> DataFrame:
    """Transactions, dollars and counterparties of each entity value in the hours up to each transaction.

    A window takes in everything at the transaction's own second and nothing that is
    exactly the window's length older. A counterparty is present from its first
    transaction until a window's length after one that no other follows in time.
    Rows without a time or a value are left out.
    """
    sides = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).alias("value"), F.col(c).alias("other"))
                      for e, c in VELOCITY_ENTITIES.items()])
    long = df.where(F.col(at).isNotNull()).select(
        key, F.col(at).alias("when"), exact_dollars(F.col(usd)).alias("usd"), F.explode(sides).alias("s")).select(
        key, "when", "usd", "s.*").where("value is not null")
    same = Window.partitionBy("entity", "value", "other").orderBy("when")
    near = long.withColumns({"before": F.lag("when").over(same), "after": F.lead("when").over(same)})
    zero = F.lit(0).cast("decimal(28,6)")

    def event(when: Column, turn: int, change: dict[int, tuple[Column, Column, Column]]) -> Column:
        nothing = (F.lit(0), zero, F.lit(0))
        sums = [v.alias(f"{name}_{h}") for h in hours
                for name, v in zip(("n", "usd", "other"), change.get(h, nothing), strict=True)]
        return F.struct(when.alias("when"), F.lit(turn).alias("turn"), *sums)

    length = {h: F.expr(f"interval {h} hours") for h in hours}
    named = F.col("other").isNotNull()
    comes = {h: (F.lit(1), F.col("usd"), F.when(
        named & (F.col("before").isNull() | (F.col("before") + length[h] <= F.col("when"))), 1).otherwise(0)) for h in hours}
    goes = {h: (F.lit(-1), (-F.col("usd")).cast("decimal(28,6)"), F.when(
        named & (F.col("after").isNull() | (F.col("when") + length[h] <= F.col("after"))), -1).otherwise(0)) for h in hours}
    # At equal times the question (turn 1) comes after what happens then.
    events = [event(F.col("when"), 0, comes), event(F.col("when"), 1, {}),
              *[event(F.col("when") + length[h], 0, {h: goes[h]}) for h in hours]]
    flat = near.select(key, "entity", "value", F.explode(F.array(*events)).alias("e")).select(key, "entity", "value", "e.*")
    names = [f"{name}_{h}" for h in hours for name in ("n", "usd", "other")]
    summed = running_sums(flat, [F.col("when").asc(), F.col("turn").asc()], {f"sum_{n}": n for n in names},
                          ("entity", "value")).where("turn = 1")
    per_window = F.array(*[F.struct(
        F.lit(h).alias("window_hours"), F.col(f"sum_n_{h}").cast("bigint").alias("transactions"),
        F.col(f"sum_usd_{h}").cast("double").alias("usd_total"),
        F.col(f"sum_other_{h}").cast("bigint").alias("counterparties")) for h in hours])
    return summed.select(key, "entity", F.explode(per_window).alias("w")).select(key, "entity", "w.*")
