from pyspark.sql import functions as F

from fraudlens.operators import evaluation as EV

# Eight scored rows with ties at 0.8 and 0.3.
ROWS = [("1", 0.9, 1), ("2", 0.8, 0), ("3", 0.8, 1), ("4", 0.6, 0), ("5", 0.4, 1), ("6", 0.3, 0), ("7", 0.3, 0),
        ("8", 0.1, 0)]


def _scored(spark, extra_model=False):
    rows = [("m", *r) for r in ROWS]
    if extra_model:
        rows += [("flat", k, 0.5, y) for _, k, _, y in rows]
    return spark.createDataFrame(rows, "model_name string, correlative_no string, score double, label int") \
        .repartition(3)


def test_ranking_metrics(spark):
    curve = EV.curve_table(_scored(spark, True))
    got = {r["model_name"]: r for r in EV.ranking_metrics(curve).collect()}
    assert abs(got["m"]["roc_auc"] - 0.833333) < 1e-6
    assert abs(got["m"]["average_precision"] - 0.755556) < 1e-6
    assert got["flat"]["roc_auc"] == 0.5


def test_thresholds(spark):
    curve = EV.curve_table(_scored(spark))
    f = EV.threshold_fbeta(curve, 2.0).first()
    assert f["threshold"] == 0.4 and abs(f["f_beta"] - 0.882353) < 1e-6
    f1 = EV.threshold_fbeta(curve, 1.0).first()
    assert f1["threshold"] == 0.4 and abs(f1["f_beta"] - 0.75) < 1e-6
    b = EV.threshold_balanced_accuracy(curve).first()
    assert b["threshold"] == 0.4 and abs(b["balanced_accuracy"] - 0.8) < 1e-9
    c = EV.threshold_cost(curve, 10.0, 1.0).first()
    assert c["threshold"] == 0.4 and abs(c["cost"] - 0.25) < 1e-9
    a = EV.threshold_alert_rate(curve, 0.25).first()
    assert (a["k"], a["threshold"], a["flagged"]) == (2, 0.8, 3)
    p = EV.threshold_pr_auc(curve).first()
    assert p["threshold"] == 0.1


def test_curves_have_end_points(spark):
    curve = EV.curve_table(_scored(spark))
    pr = EV.pr_curve(curve).collect()
    assert len(pr) == 7
    end = [r for r in pr if r["threshold"] is None][0]
    assert (end["precision"], end["recall"]) == (1.0, 0.0)
    roc = {r["threshold"]: r for r in EV.roc_curve(curve).collect()}
    assert roc[None]["fpr"] == 0.0 and roc[0.1]["fpr"] == 1.0 and roc[0.1]["tpr"] == 1.0


def test_precision_recall_at_k(spark):
    got = EV.precision_recall_at_k(_scored(spark), (0.25,)).first()
    assert got["k"] == 2 and got["precision"] == 0.5 and abs(got["recall"] - 1 / 3) < 1e-9


def test_operating_and_report(spark):
    flags = _scored(spark).withColumn("split", F.lit("test")).withColumn(
        "flagged", (F.col("score") >= 0.4).cast("int"))
    op = EV.operating_metrics(flags).first()
    assert (op["tp"], op["fp"], op["fn"], op["tn"]) == (3, 2, 0, 3)
    assert op["precision"] == 0.6 and op["recall"] == 1.0
    rep = {r["row_name"]: r for r in EV.classification_report(flags).collect()}
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["precision"] is None
    assert rep["0"]["support"] == 5 and rep["1"]["support"] == 3
    assert abs(rep["macro avg"]["recall"] - (0.6 + 1.0) / 2) < 1e-12
