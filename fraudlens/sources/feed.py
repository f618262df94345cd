"""Dictionary-driven typed loads of the transaction and case feeds.

The feed delivers most columns as text. A data dictionary states each
column's legacy type label; the loads turn those labels into Spark types and
coerce every column with a null-on-junk parser, so bad values never fail a
job and can be counted afterwards.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import roles
from fraudlens.functions import parsing as P

# Integer columns of the feed that hold yyyyMMdd dates despite their label.
YYYYMMDD_INTEGERS = ("transaction_dt", "birth_date")


def spark_type_of_label(label: str | None) -> str:
    """Spark type name for one legacy type label (compared trimmed, upper-cased)."""
    s = (label or "").strip().upper()
    if s.startswith("VARCHAR") or s.startswith("VARHCAR"):
        return "string"
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", s.replace(" ", ""))
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    if s in ("DATE", "DATE8"):
        return "date"
    if s == "DATETIME":
        return "timestamp_ntz"
    m = re.fullmatch(r"INTEGER(\d*)", s)
    if m:
        digits = m.group(1)
        if not digits or int(digits) <= 18:
            return "bigint"
        return f"decimal({int(digits)},0)"
    return "string"


def label_type_expr(label: Column) -> Column:
    """The same mapping as :func:`spark_type_of_label`, as a Column expression."""
    s = F.upper(P.strip(label))
    dec = F.regexp_extract(F.regexp_replace(s, " ", ""), r"^DECIMAL\((\d+),(\d+)\)$", 0)
    dec_p = F.regexp_extract(F.regexp_replace(s, " ", ""), r"^DECIMAL\((\d+),(\d+)\)$", 1).try_cast("int")
    dec_s = F.regexp_extract(F.regexp_replace(s, " ", ""), r"^DECIMAL\((\d+),(\d+)\)$", 2).try_cast("int")
    int_digits = F.regexp_extract(s, r"^INTEGER(\d*)$", 1)
    return (
        F.when(s.startswith("VARCHAR") | s.startswith("VARHCAR"), F.lit("string"))
        .when(dec != "", F.format_string("decimal(%d,%d)", dec_p, dec_s))
        .when(s.isin("DATE", "DATE8"), F.lit("date"))
        .when(s == "DATETIME", F.lit("timestamp_ntz"))
        .when(s.rlike(r"^INTEGER\d*$") & ((int_digits == "") | (int_digits.try_cast("int") <= 18)), F.lit("bigint"))
        .when(s.rlike(r"^INTEGER\d+$"), F.format_string("decimal(%s,0)", int_digits.try_cast("int")))
        .otherwise(F.lit("string"))
    )


def dictionary_column_types(dictionary: DataFrame) -> DataFrame:
    """One row per dictionary entry with the Spark type its label maps to."""
    return dictionary.select(
        "field_id", "table_name", "column_name", "ordinal", "type_label",
        label_type_expr(F.col("type_label")).alias("spark_type"),
    )


def declared_types(dictionary: DataFrame, table: str) -> list[tuple[str, str]]:
    """(column, spark type) pairs of one table, in dictionary order.

    The dictionary is a fixed-size metadata table (one row per column), so it
    is read to the driver to build the projection.
    """
    rows = (
        dictionary.where(F.col("table_name") == table)
        .select("column_name", "ordinal", "type_label")
        .orderBy("ordinal", "column_name")
        .collect()
    )
    return [(r["column_name"], spark_type_of_label(r["type_label"])) for r in rows]


def coerce(c: str, source: T.DataType, target: str) -> Column:
    """Convert one raw column to ``target``, nulling values that do not parse."""
    col = F.col(f"`{c}`")
    src = source.simpleString()
    if src == target:
        return col
    if target == "date":
        if isinstance(source, (T.LongType, T.IntegerType, T.DecimalType)):
            return P.int_date(col)
        if isinstance(source, T.StringType):
            return F.coalesce(P.text_date(col), P.int_date(col)) if c in YYYYMMDD_INTEGERS else P.text_date(col)
        if isinstance(source, (T.TimestampNTZType, T.TimestampType)):
            return col.cast("date")
    if target == "timestamp_ntz":
        if isinstance(source, T.StringType):
            return P.text_timestamp(col)
        if isinstance(source, T.TimestampType):
            return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if target == "bigint" or target.startswith("decimal(") and target.endswith(",0)"):
        if isinstance(source, T.StringType):
            return P.integer(col, target)
        if isinstance(source, (T.DoubleType, T.FloatType)):
            whole = F.when(col == F.floor(col), col)
            return whole.try_cast(target)
        return col.try_cast(target)
    if target.startswith("decimal(") or target == "double":
        if isinstance(source, T.StringType):
            return P.number(col, target)
        if isinstance(source, (T.DoubleType, T.FloatType)):
            return P.nan_to_null(col).try_cast(target)
        return col.try_cast(target)
    if target == "string":
        return col.cast("string")
    return col.try_cast(target)


def typed_projection(raw: DataFrame, types: list[tuple[str, str]]) -> list[Column]:
    fields = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c, _ in types if c not in fields]
    if missing:
        raise ValueError(f"columns declared in the data dictionary are missing from the table: {missing}")
    out = []
    for c, t in types:
        target = "date" if c in YYYYMMDD_INTEGERS else t
        out.append(coerce(c, fields[c], target).cast(target).alias(c))
    return out


def type_transactions(raw: DataFrame, dictionary: DataFrame, table: str = "bank_transactions") -> DataFrame:
    """All transaction rows (null keys included) typed by the dictionary."""
    return raw.select(*typed_projection(raw, declared_types(dictionary, table)))


CASE_TYPES = [
    ("case_id", "bigint"),
    ("correlative_no", "string"),
    ("session_id", "string"),
    ("trx_date", "date"),
    ("trx_hour", "bigint"),
    ("reception_date", "date"),
    ("reception_hour", "bigint"),
    ("investigation_date", "date"),
    ("research_hour", "bigint"),
    ("closing_date", "timestamp_ntz"),
    ("closing_hour", "bigint"),
    ("result_type_cd", "string"),
    ("subtype_result_cd", "string"),
    ("trx_ind", "string"),
    ("alert_conditions_text", "string"),
    ("correction_ind", "string"),
    ("gender_alert_ind", "string"),
    ("analyst_id", "string"),
    ("case_status", "string"),
]


def type_cases(raw: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Case outcomes typed: yyyyMMdd integers to dates, closing text to timestamp and hour.

    With a dictionary the declared types are used (Date8 integers become
    dates); without one, the feed's standard case layout is assumed.
    """
    types = CASE_TYPES if dictionary is None else declared_types(dictionary, "case_outcomes")
    return raw.select(*typed_projection(raw, types))


# Columns that the sending system holds as real timestamps; JSON has them as ISO text.
SYSTEM_TIMESTAMPS = ("ingested_at",)


def with_iso_timestamps(raw: DataFrame) -> DataFrame:
    """A feed read from JSON with its system timestamps as zone-less timestamps; other text in them is null."""
    found = {f.name for f in raw.schema.fields if f.dataType == T.StringType()} & {*SYSTEM_TIMESTAMPS}
    return raw.withColumns({c: F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}T[0-9:.]+$"), F.col(c).try_cast("timestamp_ntz"))
                            for c in found}) if found else raw


def split_quarantine(typed: DataFrame, key: str = roles.KEY) -> tuple[DataFrame, DataFrame]:
    """Rows with a transaction key, and the rows set aside because theirs is null."""
    return typed.where(F.col(key).isNotNull()), typed.where(F.col(key).isNull())


def parse_losses(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Per column, values present on arrival that the typed load turned into null.

    The typed table is a row-wise projection of the raw one, so both are read
    side by side in one pass (no join).
    """
    cols = [c for c in typed.columns if c in raw.columns]
    pairs = raw.select(
        *[F.col(f"`{c}`").isNull().alias(f"r{i}") for i, c in enumerate(cols)],
        *[typed_expr.isNull().alias(f"t{i}") for i, typed_expr in enumerate(_typed_exprs(raw, typed, cols))],
    )
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(~F.col(f"r{i}") & F.col(f"t{i}")).alias(f"p{i}"))
    row = pairs.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("null_parsed"))
                                  for i, c in enumerate(cols)]))
    return row.select(stacked.alias("_s")).select("_s.*")


def _typed_exprs(raw: DataFrame, typed: DataFrame, cols: list[str]) -> list[Column]:
    fields = {f.name: f.dataType for f in raw.schema.fields}
    ttypes = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    return [coerce(c, fields[c], ttypes[c]).cast(ttypes[c]) for c in cols]


# Columns whose distinct values a task counts at once: its memory grows with their number.
COUNTED_COLUMNS = 4


def quality_report(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls on arrival, values lost to parsing and distinct raw values."""
    parts = [_quality(raw, typed, raw.columns[i:i + COUNTED_COLUMNS]) for i in range(0, len(raw.columns), COUNTED_COLUMNS)]
    return reduce(DataFrame.unionByName, parts)


def _quality(raw: DataFrame, typed: DataFrame, cols: list[str]) -> DataFrame:
    tcols = set(typed.columns)
    typed_of = dict(zip([c for c in cols if c in tcols], _typed_exprs(raw, typed, [c for c in cols if c in tcols])))
    long = raw.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"`{c}`").cast("string").alias("value"),
                    (typed_of[c].isNull() & F.col(f"`{c}`").isNotNull() if c in typed_of else F.lit(False)).alias(
                        "lost"),
                )
                for c in cols
            ])
        ).alias("_s")
    ).select("_s.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("lost").alias("_lost"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("null_raw"),
        F.sum("_lost").cast("bigint").alias("null_parsed"),
        F.count("value").cast("bigint").alias("distinct_raw"),
    )
