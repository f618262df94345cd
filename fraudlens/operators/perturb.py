"""Robustness copies of the feeds: random nulls, jittered amounts, unknown
category markers, duplicated rows and varied outcome spellings.

Every random choice is a seeded hash draw of (salt, column, row key), so a
copy is repeatable on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.functions.draws import normal, uniform

NULL_RATE = 0.03
JITTER_RATE = 0.15
JITTER_SIGMA = 0.75
UNKNOWN_RATE = 0.02
DUPLICATE_RATE = 0.01

NULLED = ("trx_total_amt", "trx_date", "trx_hour", "device_hash_no", "connection_ip_no", "phone_cell_no",
          "email_line")
UNKNOWN = ("device_hash_no", "connection_ip_no", "phone_cell_no", "email_line", "trx_origin_cd", "currency_cd")

# Spellings used when rewriting outcomes.
FRAUD_SPELLINGS = ("FRAUD", "fraud", "Fraudulent", "CONFIRMED_FRAUD")
GENUINE_SPELLINGS = ("GENUINE", "genuine", "NOT_FRAUD", "LEGIT")


def messy_transactions(trx: DataFrame, seed: int = 42, row_key: str = roles.SEQ) -> DataFrame:
    """Nulls, jittered amounts and unknown markers per column, plus duplicated rows."""
    cols = {}
    fields = {f.name: f.dataType.simpleString() for f in trx.schema.fields}
    for c in NULLED:
        if c in fields:
            cols[c] = F.when(uniform(f"null:{seed}:{c}", row_key) >= NULL_RATE, F.col(c))
    if roles.AMOUNT in fields:
        jitter = F.exp(F.lit(JITTER_SIGMA) * normal(f"jitter:{seed}", row_key))
        amt = F.col(roles.AMOUNT).try_cast("double")
        jittered = F.format_number(amt * jitter, 4)
        hit = uniform(f"jitter-pick:{seed}", row_key) < JITTER_RATE
        base = cols.get(roles.AMOUNT, F.col(roles.AMOUNT))
        cols[roles.AMOUNT] = F.when(hit & amt.isNotNull() & base.isNotNull(),
                                    F.regexp_replace(jittered, ",", "")).otherwise(base)
    for c in UNKNOWN:
        if c in fields and fields[c] == "string":
            base = cols.get(c, F.col(c))
            cols[c] = F.when(uniform(f"unknown:{seed}:{c}", row_key) < UNKNOWN_RATE,
                             F.lit(f"UNKNOWN_{c.upper()}")).otherwise(base)
    messy = trx.withColumns(cols)
    dups = messy.where(uniform(f"duplicate:{seed}", row_key) < DUPLICATE_RATE)
    return messy.unionByName(dups)


def vary_outcomes(cases: DataFrame, seed: int = 42, key: str = roles.CASE_ID, col: str = roles.OUTCOME) -> DataFrame:
    """Fraud outcomes become one of four fraud spellings, genuine ones one of four
    genuine spellings; half of any other value gets any of the eight."""
    upper = F.upper(F.trim(F.col(col)))
    u = uniform(f"outcome:{seed}", key)
    pick4 = (F.floor(u * 4) + 1).cast("int")
    pick8 = (F.floor(uniform(f"outcome-any:{seed}", key) * 8) + 1).cast("int")
    fraud = F.element_at(F.array(*[F.lit(s) for s in FRAUD_SPELLINGS]), pick4)
    genuine = F.element_at(F.array(*[F.lit(s) for s in GENUINE_SPELLINGS]), pick4)
    anyone = F.element_at(F.array(*[F.lit(s) for s in FRAUD_SPELLINGS + GENUINE_SPELLINGS]), pick8)
    is_genuine = upper.isin("GENUINE", "NOT_FRAUD", "LEGIT")
    is_fraud = upper.contains("FRAUD") & ~is_genuine
    new = (F.when(is_fraud, fraud).when(is_genuine, genuine)
           .when(uniform(f"outcome-other:{seed}", key) < 0.5, anyone).otherwise(F.col(col)))
    return cases.withColumn(col, new)
