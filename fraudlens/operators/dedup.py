"""Keep-latest deduplication, case choice and the labelled join.

All choices are grouped aggregations (``max_by`` over a struct ordering key),
which Spark combines map-side before the shuffle, so a key with many rows
never lands whole in one buffer.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.functions import parsing as P


def _fields(cols: list[str], key: str) -> list[Column]:
    """Columns of the chosen ``_row``; the key is the grouped one, so a join by it needs no new shuffle."""
    return [(F.col("_key") if c == key else F.col("_row").getField(c)).alias(c) for c in cols]


def latest_version(
    trx: DataFrame, key: str = roles.KEY, seq: str = roles.SEQ, versions_name: str | None = "versions"
) -> DataFrame:
    """Last delivered version per non-null key: the row with the greatest sequence number.

    Exact repeated deliveries share their sequence number and so count once
    in ``versions`` (distinct sequence numbers per key), which None leaves out.
    """
    cols = [c for c in trx.columns]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    keyed = trx.where(F.col(key).isNotNull())
    kept = keyed.groupBy(F.col(key).alias("_key")).agg(F.max_by(row, F.col(seq)).alias("_row"))
    if versions_name is None:
        return kept.select(*_fields(cols, key))
    # Counted apart: a distinct count beside whole rows would shuffle them once more.
    versions = keyed.groupBy(F.col(key).alias("_key")).agg(F.count_distinct(F.col(seq)).alias(versions_name))
    return kept.join(versions, "_key", "left").select(*_fields(cols, key), versions_name)


def latest_case(cases: DataFrame, key: str = roles.KEY, closed: str = roles.CLOSING_DATE,
                case_id: str = roles.CASE_ID, count_name: str = "cases") -> DataFrame:
    """One case per non-null key: an open case (null closing date) first, then the
    latest closing date, then the greater case id. ``cases`` counts all of the key's cases."""
    cols = cases.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank_key = F.struct(
        F.col(closed).isNull().cast("int"),
        F.coalesce(F.col(closed).cast("timestamp_ntz"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.col(case_id),
    )
    chosen = (
        cases.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max_by(row, rank_key).alias("_row"), F.count(F.lit(1)).alias(count_name))
    )
    return chosen.select(*_fields(cols, key), count_name)


def join_cases(trx: DataFrame, cases: DataFrame, key: str = roles.KEY, suffix: str = roles.CASE_SUFFIX,
               columns: Collection[str] | None = None) -> DataFrame:
    """Left-join one case per key onto transactions; clashing case columns get ``suffix``.

    ``columns`` are those of the whole transaction table, if ``trx`` has only some of them.
    """
    if key not in trx.columns:
        raise ValueError(f"transaction table has no key column {key!r}")
    if key not in cases.columns:
        raise ValueError(f"case table has no key column {key!r}")
    clash = set(trx.columns if columns is None else columns) - {key}
    renamed = cases.select(
        *[F.col(f"`{c}`").alias(c + suffix if c in clash else c) for c in cases.columns]
    )
    return trx.join(renamed, on=key, how="left")


def label_and_clean(joined: DataFrame, flag: str = roles.FLAG, outcome: str = roles.OUTCOME,
                    drop: tuple[str, ...] = roles.POST_INVESTIGATION) -> DataFrame:
    """Add the 0/1 label and drop post-investigation columns.

    The label comes from the fraud flag when the flag column exists, else from
    the investigation outcome text. One of the two must exist.
    """
    if flag in joined.columns:
        label = P.flag_label(flag)
    elif outcome in joined.columns:
        label = P.outcome_label(outcome)
    else:
        raise ValueError(f"no label source: neither {flag!r} nor {outcome!r} is present")
    out = joined.withColumn(roles.LABEL, label)
    return out.drop(*[c for c in drop if c in out.columns])


def labeled_transactions(typed_trx: DataFrame, typed_cases: DataFrame, key: str = roles.KEY,
                         seq: str = roles.SEQ, columns: Collection[str] | None = None) -> DataFrame:
    """One labelled row per transaction key: the latest version joined to its latest case.

    With ``columns``, only these are returned, after key, sequence number and label. The
    others aren't carried through the shuffles, which a wide table makes expensive.
    """
    if columns is None:
        kept = latest_version(typed_trx, key, seq, None)
        case = latest_case(typed_cases, key).drop("cases")
        return label_and_clean(join_cases(kept, case, key))
    source = roles.FLAG if roles.FLAG in typed_trx.columns else roles.OUTCOME
    trx = typed_trx.select(*[c for c in typed_trx.columns if c in {key, seq, source, *columns}])
    named = {c: c + roles.CASE_SUFFIX if c in typed_trx.columns else c for c in typed_cases.columns}
    of_case = {c for c, name in named.items() if c != key and (name in columns or name == source)}
    kept = latest_version(trx, key, seq, None)
    if of_case:
        needed = {key, roles.CLOSING_DATE, roles.CASE_ID} | of_case
        case = latest_case(typed_cases.select(*[c for c in typed_cases.columns if c in needed]), key).drop("cases")
        kept = join_cases(kept, case, key, columns=typed_trx.columns)
    first = (key, seq, roles.LABEL)
    return label_and_clean(kept).select(*first, *[c for c in columns if c not in first])
