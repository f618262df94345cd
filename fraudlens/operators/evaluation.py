"""Score curves, threshold choice and classification metrics.

Every function takes a scored table ``(group..., key, label, score)`` so one
job covers all models and splits. The core is the *curve table*: one row per
group and distinct score with the positives and negatives at that score and
the running totals from the top score down (``tp``, ``fp``). It is built with
:func:`fraudlens.operators.ranking.running_sums`, so no model's scores are ever
sorted in one task. Threshold searches are single aggregations over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import roles
from fraudlens.operators.ranking import ranked, running_sums

EPS = 1e-9


def latest_scores(scores: DataFrame, labeled: DataFrame, key: str = roles.KEY, model: str = "model_name",
                  label: str = roles.LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """Scored rows: valid scores of labelled keys, one per key and model (latest
    ``scored_at``, then greatest ``score_id``), with the key's label and the columns ``keep``."""
    valid = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    pick = valid.groupBy(model, key).agg(
        F.max_by(F.col("score"), F.struct(F.col("scored_at"), F.col("score_id"))).alias("score"),
        F.max_by(F.col("scored_at"), F.struct(F.col("scored_at"), F.col("score_id"))).alias("scored_at"),
    )
    return pick.join(labeled.select(key, label, *keep), on=key, how="inner")


def curve_table(scored: DataFrame, groups: Sequence[str] = ("model_name",), label: str = roles.LABEL,
                score: str = "score") -> DataFrame:
    """Per group and distinct score: pos_at, neg_at and descending running tp, fp,
    with the group totals P and N."""
    at = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos_at"), F.count_if(F.col(label) != 1).alias("neg_at")
    )
    cum = running_sums(at, [F.col(score).desc()], {"tp": F.col("pos_at"), "fp": F.col("neg_at")}, groups)
    totals = at.groupBy(*groups).agg(F.sum("pos_at").alias("P"), F.sum("neg_at").alias("N"))
    # Totals have one row per group (model, split): a small, bounded table.
    return cum.join(F.broadcast(totals), on=list(groups), how="inner").withColumnRenamed(score, "threshold")


def pr_curve(curve: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    rows = curve.select(
        *groups, "threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    )
    end = curve.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return rows.unionByName(end)


def roc_curve(curve: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    rows = curve.select(
        *groups, "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    start = curve.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return start.unionByName(rows)


def ranking_metrics(curve: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """ROC AUC (ties count half) and average precision per group."""
    tp_before = F.col("tp") - F.col("pos_at")
    auc_term = F.col("neg_at") * (tp_before + F.col("pos_at") / 2.0)
    ap_term = F.col("pos_at") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = curve.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap")
    )
    return agg.select(
        *groups,
        (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
        F.col("P").cast("bigint").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"),
    )


def _candidates(curve: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Distinct-score candidates plus the extra (threshold 1.0, p 1, r 0) candidate."""
    c = curve.select(
        *groups, "threshold", "tp", "fp", "P", "N",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("P")), F.lit(0.0)).alias("recall"),
    )
    extra = curve.groupBy(*groups).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *groups, F.lit(1.0).alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), "P", "N", F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return c.unionByName(extra.withColumns({"tp": F.col("tp").cast(c.schema["tp"].dataType),
                                            "fp": F.col("fp").cast(c.schema["fp"].dataType)}))


def threshold_fbeta(curve: DataFrame, beta: float = 2.0, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Threshold maximising F-beta (lowest threshold on a tie); 0.5 and zeros with no candidate."""
    b2 = beta * beta
    c = _candidates(curve, groups).where(F.col("precision") + F.col("recall") > 0)
    f = (1 + b2) * F.col("precision") * F.col("recall") / (b2 * F.col("precision") + F.col("recall") + EPS)
    c = c.withColumn("f_beta", f)
    best = c.groupBy(*groups).agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f_beta"),
                 F.struct(F.col("f_beta"), -F.col("threshold"))).alias("_b")
    )
    allg = curve.select(*groups).distinct()
    out = allg.join(best, on=list(groups), how="left")
    return out.select(
        *groups,
        F.coalesce(F.col("_b.threshold"), F.lit(0.5)).alias("threshold"),
        F.coalesce(F.col("_b.precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.col("_b.recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.col("_b.f_beta"), F.lit(0.0)).alias("f_beta"),
    )


def threshold_balanced_accuracy(curve: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    c = _candidates(curve, groups).where(F.col("precision") + F.col("recall") > 0)
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("P"))
    tnr = F.try_divide((F.col("N") - F.col("fp")).cast("double"), F.col("N"))
    c = c.withColumn("balanced_accuracy", (tpr + tnr) / 2.0)
    best = c.groupBy(*groups).agg(
        F.max_by(F.struct("threshold", "balanced_accuracy"),
                 F.struct(F.col("balanced_accuracy"), -F.col("threshold"))).alias("_b")
    )
    return best.select(*groups, "_b.threshold", "_b.balanced_accuracy")


def threshold_pr_auc(curve: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """The PR-AUC objective does not depend on the threshold: the lowest score that catches a positive wins."""
    low = curve.where(F.col("tp") > 0).groupBy(*groups).agg(F.min("threshold").alias("threshold"))
    ap = ranking_metrics(curve, groups).select(*groups, F.col("average_precision").alias("value"))
    return low.join(ap, on=list(groups), how="inner")


def threshold_cost(curve: DataFrame, fn_cost: float = 10.0, fp_cost: float = 1.0,
                   groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Threshold minimising (fn_cost*FN + fp_cost*FP)/n; "flag nothing" is the highest candidate."""
    c = curve.select(*groups, "threshold", (F.col("P") - F.col("tp")).alias("fn"), "fp", "P", "N")
    nothing = curve.groupBy(*groups).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.col("P").alias("fn"),
        F.lit(0).cast("bigint").alias("fp"), "P", "N",
    )
    c = c.unionByName(nothing.withColumns({"fn": F.col("fn").cast(c.schema["fn"].dataType),
                                           "fp": F.col("fp").cast(c.schema["fp"].dataType)}))
    c = c.withColumn("cost", (fn_cost * F.col("fn") + fp_cost * F.col("fp")) / (F.col("P") + F.col("N")))
    rank_key = F.struct(-F.col("cost"), F.col("threshold").isNull().cast("int"),
                        F.coalesce(F.col("threshold"), F.lit(0.0)))
    best = c.groupBy(*groups).agg(F.max_by(F.struct("threshold", "fn", "fp", "cost"), rank_key).alias("_b"))
    return best.select(*groups, "_b.threshold", F.col("_b.fn").cast("bigint").alias("fn"),
                       F.col("_b.fp").cast("bigint").alias("fp"), "_b.cost")


def threshold_alert_rate(curve: DataFrame, rate: float = 0.02, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """k = max(1, int(n*rate)); the threshold is the k-th highest score and ties flag more rows."""
    n = F.col("P") + F.col("N")
    k = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(rate))).cast("bigint")
    c = curve.withColumn("k", k).where(F.col("tp") + F.col("fp") >= F.least(F.col("k"), n))
    best = c.groupBy(*groups).agg(F.max_by(F.struct("k", "threshold", "tp", "fp", "P", "N"),
                                           F.col("threshold")).alias("_b"))
    b = best.select(*groups, "_b.*")
    flagged = F.col("tp") + F.col("fp")
    p = F.col("tp") / flagged
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("P")), F.lit(0.0))
    return b.select(
        *groups, "k", "threshold", flagged.cast("bigint").alias("flagged"), p.alias("precision"), r.alias("recall"),
        (flagged / (F.col("P") + F.col("N"))).alias("alert_rate"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
    )


def precision_recall_at_k(scored: DataFrame, fractions: Sequence[float] = (0.01, 0.02, 0.05),
                          groups: Sequence[str] = ("model_name",), key: str = roles.KEY,
                          label: str = roles.LABEL) -> DataFrame:
    """Precision and recall among exactly the top k = max(1, int(n*f)) rows (ties by key)."""
    r = ranked(scored, [F.col("score").desc(), F.col(key).asc()], groups, "_r")
    totals = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_P"))
    # One row per group and requested fraction.
    ks = totals.withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions]))).withColumn(
        "k", F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.col("fraction"))).cast("bigint")
    )
    hits = r.join(F.broadcast(ks), on=list(groups), how="inner").where(F.col("_r") <= F.col("k"))
    agg = hits.groupBy(*groups, "fraction", "k", "_P").agg(F.count_if(F.col(label) == 1).alias("_hits"))
    out = ks.join(agg.drop("k", "_P"), on=[*groups, "fraction"], how="left").fillna(0, ["_hits"])
    return out.select(
        *groups, "fraction", "k",
        (F.col("_hits") / F.col("k")).alias("precision"),
        F.coalesce(F.try_divide(F.col("_hits").cast("double"), F.col("_P")), F.lit(0.0)).alias("recall"),
    )


def confusion(flags: DataFrame, groups: Sequence[str], label: str = roles.LABEL,
              flagged: str = "flagged") -> DataFrame:
    y, f = F.col(label) == 1, F.col(flagged) == 1
    return flags.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"),
        F.count_if(y & ~f).alias("fn"), F.count_if(~y & ~f).alias("tn"),
    )


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def operating_metrics(flags: DataFrame, groups: Sequence[str] = ("model_name", "split"),
                      label: str = roles.LABEL) -> DataFrame:
    c = confusion(flags, groups, label)
    p = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *groups, "rows", "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
        (F.col("fp") / (F.col("fp") + F.col("tn") + EPS)).alias("fpr"),
        (F.col("tn") / (F.col("tn") + F.col("fp") + EPS)).alias("specificity"),
        ((F.col("tp") + F.col("fp")) / F.greatest(F.lit(1), F.col("rows"))).alias("alert_share"),
    )


def classification_report(flags: DataFrame, groups: Sequence[str] = ("model_name", "split"),
                          label: str = roles.LABEL) -> DataFrame:
    c = confusion(flags, groups, label)

    def cls(name, tp, fp, fn, support):
        p = _safe(tp, tp + fp)
        r = _safe(tp, tp + fn)
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                        support.cast("bigint").alias("support"))

    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    c1 = cls("1", tp, fp, fn, tp + fn)
    c0 = cls("0", tn, fn, fp, tn + fp)
    acc = F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"), _safe(tp + tn, rows).alias("f1"),
                   rows.cast("bigint").alias("support"))
    per = c.select(*groups, "rows", c0.alias("c0"), c1.alias("c1"), acc.alias("acc"))

    def avg(name, w0, w1):
        return F.struct(
            F.lit(name).alias("row_name"),
            (F.col("c0.precision") * w0 + F.col("c1.precision") * w1).alias("precision"),
            (F.col("c0.recall") * w0 + F.col("c1.recall") * w1).alias("recall"),
            (F.col("c0.f1") * w0 + F.col("c1.f1") * w1).alias("f1"),
            F.col("rows").cast("bigint").alias("support"),
        )

    w0 = _safe(F.col("c0.support"), F.col("rows"))
    w1 = _safe(F.col("c1.support"), F.col("rows"))
    per = per.select(*groups, F.array(F.col("c0"), F.col("c1"), F.col("acc"), avg("macro avg", 0.5, 0.5),
                                      avg("weighted avg", w0, w1)).alias("_rows"))
    return per.select(*groups, F.explode("_rows").alias("_r")).select(*groups, "_r.*")


def alert_threshold(scored_val: DataFrame, rate: float = 0.02, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group, the k-th highest validation score with k = max(1, int(n*rate))."""
    curve = curve_table(scored_val, groups)
    return threshold_alert_rate(curve, rate, groups).select(*groups, "threshold")


def apply_threshold(scored: DataFrame, thresholds: DataFrame, groups: Sequence[str] = ("model_name",)) -> DataFrame:
    """Flag rows scoring at or above their group's threshold (one row per model: broadcast)."""
    out = scored.join(F.broadcast(thresholds), on=list(groups), how="inner")
    return out.withColumn("flagged", F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0).cast("int"))


def minmax_scale(scored: DataFrame, groups: Sequence[str] = ("model_name", "split")) -> DataFrame:
    """(score - min) / (max - min + 1e-9) within each group."""
    mm = scored.groupBy(*groups).agg(F.min("score").alias("_mn"), F.max("score").alias("_mx"))
    out = scored.join(F.broadcast(mm), on=list(groups), how="inner")
    return out.withColumn("scaled", (F.col("score") - F.col("_mn")) / (F.col("_mx") - F.col("_mn") + EPS)).drop(
        "_mn", "_mx")


def best_by(report: DataFrame, metric: str, name: str = "model_name") -> DataFrame:
    """The row with the highest metric (null last); a tie goes to the smallest name."""
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc())
    # A report has one row per model: ordering it whole is fine.
    return report.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def compare_models(scored: DataFrame, model: str = "model_name", key: str = roles.KEY, label: str = roles.LABEL) -> DataFrame:
    """Whether one model ranks positives better than another, on the rows that both scored.

    A row's win share is the share of the other class that its score orders rightly
    against it, ties counting half. The two models' win shares of the same row are
    compared, so the error takes into account that both saw the same rows (DeLong).
    One row per pair of models; the rows grow with the number of pairs.
    """
    left = scored.select(F.col(model).alias("model_a"), key, label, F.col("score").alias("score_a"))
    right = scored.select(F.col(model).alias("model_b"), key, F.col("score").alias("score_b"))
    both = left.join(right, key).where("model_a < model_b")
    pair = ["model_a", "model_b"]
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("score_a").alias("score")),
                              F.struct(F.lit(1).alias("side"), F.col("score_b").alias("score")))).alias("s")
    long = both.select(*pair, key, label, sides).select(*pair, key, label, "s.*")
    curve = curve_table(long, (*pair, "side"), label).withColumnRenamed("threshold", "score")
    shares = curve.select(
        *pair, "side", "score",
        F.try_divide(F.col("N") - F.col("fp") + F.col("neg_at") / 2, F.col("N")).alias("positive_wins"),
        F.try_divide(F.col("tp") - F.col("pos_at") / 2, F.col("P")).alias("negative_wins"))
    is_positive = F.col(label) == 1
    wins = long.join(shares, [*pair, "side", "score"]).withColumn(
        "wins", F.when(is_positive, F.col("positive_wins")).otherwise(F.col("negative_wins")))
    own = lambda side: F.max(F.when(F.col("side") == side, F.col("wins")))
    rows = wins.groupBy(*pair, key, label).agg(own(-1).alias("a"), own(1).alias("b")).withColumn("d", F.col("b") - F.col("a"))
    part = lambda value, positive: F.when(is_positive if positive else ~is_positive, value)
    out = rows.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_positive).alias("positives"),
        F.avg(part(F.col("a"), True)).alias("roc_auc_a"), F.avg(part(F.col("b"), True)).alias("roc_auc_b"),
        F.var_samp(part(F.col("d"), True)).alias("_vp"), F.var_samp(part(F.col("d"), False)).alias("_vn"))
    negatives = F.col("rows") - F.col("positives")
    error = F.when((F.col("positives") > 1) & (negatives > 1), F.sqrt(
        F.try_divide(F.col("_vp"), F.col("positives")) + F.try_divide(F.col("_vn"), negatives)))
    out = out.withColumn("difference", F.col("roc_auc_b") - F.col("roc_auc_a")).withColumn("standard_error", error)
    out = out.withColumns({"lower_95": F.col("difference") - 1.96 * F.col("standard_error"),
                           "upper_95": F.col("difference") + 1.96 * F.col("standard_error")})
    better = F.when(F.col("lower_95") > 0, F.col("model_b")).when(F.col("upper_95") < 0, F.col("model_a"))
    return out.select(*pair, "rows", "positives", "roc_auc_a", "roc_auc_b", "difference", "standard_error", "lower_95",
                      "upper_95", better.alias("better"))
