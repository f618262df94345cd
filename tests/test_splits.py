import datetime as dt

from pyspark.sql import functions as F

from fraudlens.operators import splits


def _rows(n_pos, n_neg):
    base = dt.date(2024, 1, 1)
    rows = [(f"P{i:03d}", 1, base + dt.timedelta(days=i % 30), i) for i in range(n_pos)]
    rows += [(f"N{i:04d}", 0, base + dt.timedelta(days=i % 50), 10000 + i) for i in range(n_neg)]
    return rows


def test_temporal_split_quotas(spark):
    df = spark.createDataFrame(_rows(7, 90), "correlative_no string, label int, trx_date date, rt_frd_jump_key long")
    out = splits.temporal_split(df)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert (counts[(1, "train")], counts[(1, "validation")], counts[(1, "test")]) == (4, 1, 2)
    assert (counts[(0, "train")], counts[(0, "validation")], counts[(0, "test")]) == (62, 13, 15)
    # Within a class, later dates never sit in an earlier split.
    neg = out.where("label = 0")
    last_train = neg.where("split = 'train'").agg(F.max("trx_date")).first()[0]
    first_test = neg.where("split = 'test'").agg(F.min("trx_date")).first()[0]
    assert last_train <= first_test


def test_null_dates_sort_last(spark):
    rows = [("A", 0, None, 1), ("B", 0, dt.date(2024, 1, 1), 2)] + [
        (f"C{i}", 0, dt.date(2024, 1, 2), 3 + i) for i in range(8)]
    out = {r["correlative_no"]: r["rank_in_class"] for r in splits.temporal_split(
        spark.createDataFrame(rows, "correlative_no string, label int, trx_date date, rt_frd_jump_key long")).collect()}
    assert out["B"] == 1 and out["A"] == 10


def test_rebalance(spark):
    rows = [(f"P{i}", 1, s) for i, s in enumerate(["train", "train", "train", "test", "test"])]
    rows += [(f"N{i}", 0, "train") for i in range(100)]
    out = splits.split_rebalance(spark.createDataFrame(rows, "correlative_no string, label int, split string"))
    pos = {r["split"]: r["count"] for r in out.where("label = 1").groupBy("split").count().collect()}
    assert pos == {"train": 1, "validation": 2, "test": 2}
    neg = {r["split"]: r["count"] for r in out.where("label = 0").groupBy("split").count().collect()}
    assert neg == {"train": 70, "validation": 15, "test": 15}


def test_downsample_and_permutation(spark):
    rows = [(f"P{i}", 1) for i in range(10)] + [(f"N{i:04d}", 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "correlative_no string, label int")
    kept = splits.negative_downsample(df, target_rate=0.02)
    assert kept.where("label = 0").count() == 490 and kept.where("label = 1").count() == 10
    assert splits.negative_downsample(df, target_rate=0.6).count() == 1010
    perm = splits.row_permutation(df.repartition(5))
    again = splits.row_permutation(df.repartition(2))
    a = {r["correlative_no"]: r["position"] for r in perm.collect()}
    b = {r["correlative_no"]: r["position"] for r in again.collect()}
    assert a == b and sorted(a.values()) == list(range(1, 1011))


def test_stratified_split(spark):
    rows = [(f"P{i}", 1) for i in range(13)] + [(f"N{i:04d}", 0) for i in range(487)]
    out = splits.stratified_random_split(spark.createDataFrame(rows, "correlative_no string, label int"))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["test"] == 100 and counts["validation"] == 50 and counts["train"] == 350


def test_class_balance(spark):
    rows = [("a", 1, "train"), ("b", 0, "train"), ("c", 0, "test")]
    out = {r["split"]: r for r in splits.class_balance(
        spark.createDataFrame(rows, "correlative_no string, label int, split string")).collect()}
    assert out["all"]["rows"] == 3 and out["train"]["positive_rate"] == 0.5
