"""Shared inputs of the jobs: typed tables, the labelled table and its splits.

Each function reads the raw tables from ``tables_dir`` and returns a lazy
DataFrame; jobs that reuse an input many times cut its lineage by writing it
as a Parquet table in the cluster's shared folder and reading it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.functions import parsing as P
from fraudlens.operators import dedup, splits
from fraudlens.session import cut_lineage, folder_state, on_release, read_table, spread
from fraudlens.sources import feed

# Derived tables reused by many jobs (the labelled table and its split) are
# materialised once per session and state of the tables folder in the shared
# checkpoint folder, like a team's intermediate tables: new or rewritten input
# files lead to new derived tables.
_MATERIALISED: dict = {}


def clear_cache() -> None:
    """Forget what was derived, so the next job derives it anew."""
    _MATERIALISED.clear()


on_release(clear_cache)


def memo(spark: SparkSession, tables_dir: str, name: str, build):
    """Build an input once per session and state of the tables folder."""
    key = (id(spark), tables_dir, name)
    state = folder_state(spark, tables_dir)
    if _MATERIALISED.get(key, (None,))[0] != state:
        _MATERIALISED[key] = (state, build())
    return _MATERIALISED[key][1]


def materialised(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """As ``memo``, for a table: written to the shared folder and read back."""
    return memo(spark, tables_dir, name, lambda: cut_lineage(build()))


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "bank_transactions"))


def raw_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "case_outcomes"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "model_scores"))


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "data_dictionary")


def typed_transactions(spark: SparkSession, tables_dir: str, keep_null_keys: bool = False) -> DataFrame:
    typed = feed.type_transactions(raw_transactions(spark, tables_dir), dictionary(spark, tables_dir))
    return typed if keep_null_keys else typed.where(F.col(roles.KEY).isNotNull())


def typed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.type_cases(raw_cases(spark, tables_dir), dictionary(spark, tables_dir))


# The raw columns that jobs read from the kept versions. The feed has many more, which
# would make up most of what is shuffled and stored.
KEPT_COLUMNS = (roles.SEQ, roles.KEY, roles.FLAG, roles.AMOUNT, roles.TRX_DATE, roles.TRX_HOUR, roles.TRX_DT, "ingested_at",
                "session_id", "currency_cd", "exchange_rate", "trx_origin_cd", "ip_country_cd", "city_or_location_name",
                "customer_segment_name", *roles.ENTITIES)


def kept_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered version of each transaction key, raw text values of ``KEPT_COLUMNS``, plus ``versions``."""
    return materialised(spark, tables_dir, "kept_raw", lambda: dedup.latest_version(
        raw_transactions(spark, tables_dir).select(*KEPT_COLUMNS)))


def kept_columns(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """As ``kept_raw``, with key, sequence number and ``columns`` alone: what a job doesn't read, it needn't shuffle."""
    wanted = tuple(dict.fromkeys((roles.KEY, roles.SEQ, *columns)))
    return materialised(spark, tables_dir, f"kept_raw {sorted(wanted)}", lambda: dedup.latest_version(
        raw_transactions(spark, tables_dir).select(*wanted), versions_name=None))


def kept_raw_parsed(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Kept raw versions, or some of their columns, with parsed amount, hour, event time and date where these are among them."""
    kept = kept_raw(spark, tables_dir) if columns is None else kept_columns(spark, tables_dir, columns)
    parsed = {
        "amount": (P.number, roles.AMOUNT),
        "hour": (P.integer, roles.TRX_HOUR),
        "trx_dt_parsed": (P.text_timestamp, roles.TRX_DT),
        "trx_date_parsed": (P.int_date, roles.TRX_DATE),
    }
    return kept.withColumns({name: parse(c) for name, (parse, c) in parsed.items() if c in kept.columns})


def labeled_plan(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The labelled table, or some of its columns, not yet computed."""
    return dedup.labeled_transactions(typed_transactions(spark, tables_dir), typed_cases(spark, tables_dir), columns=columns)


def labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled, typed row per transaction key (post-investigation columns dropped)."""
    return materialised(spark, tables_dir, "labeled", lambda: labeled_plan(spark, tables_dir))


def labeled_with_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled(spark, tables_dir).withColumn("amount", F.col(roles.AMOUNT).cast("double"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, sequence number, label and date of each labelled transaction."""
    return materialised(spark, tables_dir, "labels", lambda: labeled_plan(spark, tables_dir, (roles.TRX_DATE,)))


def split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label, date, ``rank_in_class`` and temporal ``split`` of each labelled transaction."""
    return materialised(spark, tables_dir, "split_labels", lambda: splits.temporal_split(labels(spark, tables_dir)).select(
        roles.KEY, roles.LABEL, roles.TRX_DATE, "rank_in_class", "split"))


def temporal(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The labelled table, or some of its columns, with ``rank_in_class`` and the temporal ``split``.

    Rows are ranked by their labels and dates alone. The split then joins the
    table by key, as the table's own rows were chosen, without another shuffle of them.
    """
    def build() -> DataFrame:
        table = labeled_plan(spark, tables_dir, columns)
        if columns is None:
            table = table.withColumn("amount", F.col(roles.AMOUNT).cast("double"))
        own = [c for c in table.columns if c != roles.LABEL]
        return table.join(split_labels(spark, tables_dir).select(roles.KEY, "rank_in_class", "split"), roles.KEY).select(
            roles.LABEL, *own, "rank_in_class", "split")
    return materialised(spark, tables_dir, f"temporal {columns or ''}", build)


def raw_entities(spark: SparkSession, tables_dir: str, table: DataFrame | None = None) -> DataFrame:
    """A split table (by default the temporal one) joined to the kept version's raw entity values."""
    t = (split_labels(spark, tables_dir) if table is None else table).select(roles.KEY, roles.LABEL, "split")
    ents = kept_columns(spark, tables_dir, roles.ENTITIES).select(roles.KEY, *roles.ENTITIES)
    return t.join(ents, on=roles.KEY, how="inner")
