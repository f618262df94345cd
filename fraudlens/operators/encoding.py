"""Column roles, cardinality routing, imputation, scaling and encoding.

Everything here is fitted on the train split and applied unchanged to every
split. Fitted state is a small table (one row per column, or per column and
category for the bounded one-hot vocabularies), never a collect of row-sized
data. Per-column statistics are computed for all columns in one job by
unpivoting to (column, value) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import roles
from fraudlens.operators.ranking import exact_quantiles

LOW_CARDINALITY = 50
HIGH_CARDINALITY = 500
MIN_CATEGORY_COUNT = 10
INFREQUENT = "infrequent"
# Largest fitted per-value table that is broadcast to every task.
BROADCAST_ROWS = 1_000_000

EXCLUDED = (roles.LABEL, roles.FLAG, roles.KEY, *roles.ENTITIES, *roles.ID_LIKE)


def column_roles(schema: T.StructType, excluded: Sequence[str] = EXCLUDED) -> list[tuple[str, str, str]]:
    """(column, type name, role) for each column: excluded, numeric or categorical."""
    out = []
    for f in schema.fields:
        t = f.dataType
        if f.name in excluded or isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            role = "excluded"
        elif isinstance(t, (T.NumericType, T.BooleanType)):
            role = "numeric"
        else:
            role = "categorical"
        out.append((f.name, t.simpleString(), role))
    return out


def _long(df: DataFrame, keep: Sequence[str], cols: Sequence[str], cast: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(cast).alias("value")) for c in cols])
    return df.select(*keep, F.explode(arr).alias("_c")).select(*keep, "_c.column_name", "_c.value")


def cardinality_routes(train: DataFrame, categorical: Sequence[str],
                       allowed: Sequence[str] = roles.TARGET_ENCODING_ALLOWED,
                       entities: Sequence[str] = roles.ENTITIES) -> DataFrame:
    """Exact distinct non-null train values per categorical column and its route."""
    spark = train.sparkSession
    long = _long(train, [], categorical, "string").where(F.col("value").isNotNull())
    distinct = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = spark.createDataFrame([(c,) for c in categorical], "column_name string")
    out = names.join(counts, "column_name", "left").fillna(0, ["distinct_values"])
    level = (F.when(F.col("distinct_values") < LOW_CARDINALITY, F.lit("low"))
             .when(F.col("distinct_values") < HIGH_CARDINALITY, F.lit("medium")).otherwise(F.lit("high")))
    allowed_ok = F.col("column_name").isin(*allowed) & ~F.col("column_name").isin(*entities)
    route = (F.when(F.col("level") == "low", F.lit("one_hot"))
             .when(allowed_ok, F.lit("target")).otherwise(F.lit("drop")))
    return out.withColumn("level", level).withColumn("route", route).select(
        "column_name", F.col("distinct_values").cast("bigint"), "level", "route")


def target_rates(train: DataFrame, cols: Sequence[str], label: str = roles.LABEL) -> DataFrame:
    """Unsmoothed train fraud rate per (column, non-null value)."""
    long = _long(train, [label], cols, "string").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg((F.sum(label) / F.count(F.lit(1))).cast("double").alias("rate"))


def target_encode_long(df: DataFrame, rates: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    long = _long(df, keep, cols, "string")
    out = long.join(rates, on=["column_name", "value"], how="left")
    return out.select(*keep, "column_name", F.coalesce("rate", F.lit(0.0)).alias("encoded"))


def medians(train: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per numeric column the train median over non-null, non-NaN values.

    Exact mode interpolates (1, 2, 3, 10 gives 2.5) from running counts of
    distinct values. Approximate mode uses ``percentile_approx`` with a rank
    error of at most n/accuracy. Columns without any value are absent.
    """
    long = _long(train, [], cols, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    if exact:
        med = exact_quantiles(long, "value", [50.0], ["column_name"])
        return med.select("column_name", F.col("value").alias("fill"))
    return long.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("fill"))


def impute_long(df: DataFrame, fills: DataFrame, cols: Sequence[str], keep: Sequence[str],
                cast: str = "double") -> DataFrame:
    """One row per key and fitted column: the value, or the fill when missing."""
    long = _long(df, keep, cols, cast)
    # One fill per column: a tiny table.
    out = long.join(F.broadcast(fills), on="column_name", how="inner")
    missing = F.col("value").isNull()
    if cast == "double":
        missing = missing | F.isnan("value")
    return out.select(*keep, "column_name", F.when(missing, F.col("fill")).otherwise(F.col("value")).alias("value"),
                      missing.alias("imputed"))


def modes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null train value per column; ties go to the smallest value.

    A column without any train value has a null fill.
    """
    long = _long(train, [], cols, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct(-F.col("_n"), F.col("value")))).alias("fill"))


def scaling_stats(imputed_train_long: DataFrame) -> DataFrame:
    """Mean and population standard deviation per column (a deviation of 0 counts as 1)."""
    st = imputed_train_long.groupBy("column_name").agg(F.avg("value").alias("mean"),
                                                       F.stddev_pop("value").alias("sd"))
    return st.withColumn("sd", F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0)).otherwise(F.col("sd")))


def one_hot_slots(train_imputed_long: DataFrame) -> DataFrame:
    """Vocabulary per column: categories seen at least 10 times (binary order), then
    one shared ``infrequent`` slot when rarer categories exist."""
    counts = train_imputed_long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("train_count"))
    frequent = counts.where(F.col("train_count") >= MIN_CATEGORY_COUNT)
    # One-hot columns have fewer than 50 categories by routing, so each
    # column's vocabulary is small and can be ordered by a window.
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    slots = frequent.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
    rare = counts.where(F.col("train_count") < MIN_CATEGORY_COUNT).groupBy("column_name").agg(
        F.sum("train_count").cast("bigint").alias("train_count"))
    n_freq = frequent.groupBy("column_name").agg(F.count(F.lit(1)).alias("_k"))
    rare = rare.join(n_freq, "column_name", "left").select(
        "column_name", F.coalesce("_k", F.lit(0)).cast("int").alias("slot"), F.lit(INFREQUENT).alias("category"),
        "train_count")
    out = slots.select("column_name", "slot", F.col("value").alias("category"), "train_count").unionByName(rare)
    return out.withColumn("feature_name", F.concat_ws("_", "column_name", "category"))


def assemble(df: DataFrame, numeric: Sequence[str], output: str = "features") -> DataFrame:
    """Vector of the given double columns (nulls must already be imputed)."""
    va = VectorAssembler(inputCols=list(numeric), outputCol=output, handleInvalid="keep")
    return va.transform(df)


class FittedEncoder:
    """Train-fitted encoding of a labelled feature table into one vector per row.

    Numeric columns are median-imputed; target-routed categorical columns are
    replaced by their train fraud rate (0 when unseen or null); one-hot columns
    are mode-imputed and expanded over their train vocabulary. The fitted
    values are small tables: one row per column, or per column and category
    (fewer than 50 categories by routing). They are read to the driver only to
    build the projection.
    """

    def __init__(self, numeric, medians, target_cols, rates, onehot_slots, onehot_modes, scale=None, rare=None,
                 rate_sizes=None):
        self.numeric = list(numeric)
        self.medians = dict(medians)
        self.target_cols = list(target_cols)
        self.rates = rates
        self.onehot_slots = onehot_slots  # column -> list of (slot, category)
        self.onehot_modes = dict(onehot_modes)
        self.scale = scale
        self.rare = dict(rare or {})  # column -> categories pooled into the infrequent slot
        self.rate_sizes = dict(rate_sizes or {})  # column -> exact number of train values with a rate

    @property
    def feature_names(self) -> list[str]:
        names = [c for c in self.numeric if c in self.medians]
        names += [f"{c}_target_encoded" for c in self.target_cols]
        for c, slots in self.onehot_slots.items():
            names += [f"{c}_{cat}" for _, cat in slots]
        return names

    def transform(self, df: DataFrame, key: str = roles.KEY, keep: Sequence[str] = (),
                  output: str = "features") -> DataFrame:
        cols = {}
        for c in self.numeric:
            if c in self.medians:
                x = F.col(f"`{c}`").cast("double")
                x = F.when(x.isNull() | F.isnan(x), F.lit(self.medians[c])).otherwise(x)
                if self.scale and c in self.scale:
                    mean, sd = self.scale[c]
                    x = (x - F.lit(mean)) / F.lit(sd)
                cols[c] = x
        out = df
        for c in self.target_cols:
            r = self.rates.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_tv_{c}"), F.col("rate").alias(f"_tr_{c}"))
            # A rate table has one row per distinct train value; it is broadcast
            # only when that exact count is known to be small, else joined by key.
            if self.rate_sizes.get(c, BROADCAST_ROWS + 1) <= BROADCAST_ROWS:
                r = F.broadcast(r)
            out = out.join(r, out[f"`{c}`"].cast("string") == r[f"_tv_{c}"], "left")
            cols[f"{c}_target_encoded"] = F.coalesce(F.col(f"_tr_{c}"), F.lit(0.0))
        for c, slots in self.onehot_slots.items():
            v = F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(self.onehot_modes.get(c)))
            frequent = [cat for _, cat in slots if cat != INFREQUENT]
            for _, cat in slots:
                if cat == INFREQUENT:
                    hit = v.isNotNull() & ~v.isin(*frequent) & v.isin(*self.rare.get(c, []))
                else:
                    hit = v == F.lit(cat)
                cols[f"{c}_{cat}"] = F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))
        names = self.feature_names
        # Positional column names: category text may differ only in letter case,
        # which Spark column names do not distinguish.
        slots = [f"_f{i}" for i in range(len(names))]
        wide = out.select(key, *keep, *[cols[n].alias(s) for n, s in zip(names, slots)])
        return assemble(wide, slots, output).select(key, *keep, output)


def fit_encoder(train: DataFrame, label: str = roles.LABEL, exact_median: bool = True,
                scale: bool = False, excluded: Sequence[str] = EXCLUDED) -> FittedEncoder:
    """Fit the encoding on train rows: column roles, routes, medians, rates, vocabularies."""
    role_rows = column_roles(train.schema, excluded)
    numeric = [c for c, _, r in role_rows if r == "numeric"]
    categorical = [c for c, _, r in role_rows if r == "categorical"]
    route_rows = cardinality_routes(train, categorical).collect() if categorical else []
    routes = {r["column_name"]: r["route"] for r in route_rows}
    distinct = {r["column_name"]: r["distinct_values"] for r in route_rows}
    target_cols = [c for c in categorical if routes.get(c) == "target"]
    onehot_cols = [c for c in categorical if routes.get(c) == "one_hot"]
    med = {r["column_name"]: r["fill"] for r in medians(train, numeric, exact_median).collect()} if numeric else {}
    rates = target_rates(train, target_cols, label) if target_cols else train.sparkSession.createDataFrame(
        [], "column_name string, value string, rate double")
    mode_fill = {r["column_name"]: r["fill"] for r in modes(train, onehot_cols).collect()} if onehot_cols else {}
    slots: dict = {}
    rare: dict = {}
    if onehot_cols:
        fills = train.sparkSession.createDataFrame(list(mode_fill.items()), "column_name string, fill string")
        imputed = impute_long(train, fills, onehot_cols, [], cast="string")
        # One-hot columns have fewer than 50 train values by routing, so the
        # per-value counts are a small table; slots and rare values come from it.
        counts = imputed.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n")).collect()
        slots, rare = vocabularies([(r["column_name"], r["value"], r["n"]) for r in counts])
    scale_stats = None
    if scale and med:
        kept = [c for c in numeric if c in med]
        imp = impute_long(train, train.sparkSession.createDataFrame(list(med.items()), "column_name string, fill double"),
                          kept, [], cast="double")
        scale_stats = {r["column_name"]: (r["mean"], r["sd"]) for r in scaling_stats(imp).collect()}
    sizes = {r: distinct[r] for r in target_cols}
    return FittedEncoder(numeric, med, target_cols, rates, slots, mode_fill, scale_stats, rare, sizes)


def vocabularies(counts: Sequence[tuple[str, str, int]]) -> tuple[dict, dict]:
    """Slots and pooled rare values per column from (column, value, train count) rows.

    Values seen at least 10 times get one slot each in binary string order;
    if any value is rarer, one last ``infrequent`` slot is shared by them.
    Matches :func:`one_hot_slots`.
    """
    by_col: dict = {}
    for c, v, n in counts:
        by_col.setdefault(c, []).append((v, n))
    slots: dict = {}
    rare: dict = {}
    for c, vals in by_col.items():
        frequent = sorted((v for v, n in vals if n >= MIN_CATEGORY_COUNT), key=lambda v: v.encode("utf-8"))
        rare_vals = [v for v, n in vals if n < MIN_CATEGORY_COUNT]
        slots[c] = [(i, v) for i, v in enumerate(frequent)]
        if rare_vals:
            slots[c].append((len(frequent), INFREQUENT))
            rare[c] = rare_vals
    return slots, rare
