import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from fraudlens.operators import encoding, features


def test_time_features(spark):
    rows = [(i, dt.date(2024, 1, 6), h, a) for i, (h, a) in enumerate(
        [(-1, -5.0), (0, 0.0), (6, None), (7, 1.0), (22, 10.0), (23, 1.0), (99, 1.0), (None, 1.0)])]
    df = spark.createDataFrame(rows, "i int, trx_date date, trx_hour bigint, amount double")
    out = features.time_features(df).orderBy("i").collect()
    assert [r["is_night"] for r in out] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert out[0]["amount_log"] == 0.0 and out[2]["amount_log"] is None
    assert out[0]["dayofweek"] == 5 and out[0]["is_weekend"] == 1


def test_days_before(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 10)),
                                (dt.date(2024, 1, 5), dt.datetime(2024, 1, 3, 0)),
                                (None, dt.datetime(2024, 1, 3, 0))], "d date, v timestamp_ntz")
    got = [r[0] for r in df.select(features.days_before("d", "v")).collect()]
    assert got == [-1, 2, None]


def test_entity_frequency_and_stats(spark):
    rows = [("k1", "train", 1, "c1"), ("k2", "train", 0, "c1"), ("k3", "train", 0, None), ("k4", "train", 1, None),
            ("k5", "test", 0, "c1"), ("k6", "test", 0, "c9")]
    df = spark.createDataFrame(rows, "correlative_no string, split string, label int, customer_no string")
    freq = {r["correlative_no"]: r["freq"] for r in
            features.entity_frequency(df, entities=("customer_no",)).collect()}
    assert freq == {"k1": 2, "k2": 2, "k3": 2, "k4": 2, "k5": 1, "k6": 1}
    stats = features.entity_fraud_stats(df.where("split = 'train'"), entities=("customer_no",))
    att = {r["correlative_no"]: r for r in features.attach_entity_stats(df, stats, entities=("customer_no",)).collect()}
    assert att["k5"]["fraud_rate"] == 0.5 and att["k6"]["total_count"] == 0 and att["k3"]["fraud_count"] == 1


def test_median_mode_scale(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    med = encoding.medians(df, ["x"]).first()["fill"]
    assert med == 2.5
    assert encoding.modes(df, ["c"]).first()["fill"] == "a"
    imp = encoding.impute_long(df.withColumn("k", F.monotonically_increasing_id()),
                               spark.createDataFrame([("x", 2.5)], "column_name string, fill double"), ["x"], ["k"])
    assert imp.where("imputed").first()["value"] == 2.5
    sd = encoding.scaling_stats(imp.where(~F.col("imputed"))).first()["sd"]
    assert abs(sd - 3.535534) < 1e-6


def test_one_hot_slots(spark):
    rows = [("a",)] * 10 + [("b",)] * 9 + [("c",)]
    df = spark.createDataFrame(rows, "value string").withColumn("column_name", F.lit("col"))
    slots = [(r["slot"], r["category"], r["feature_name"]) for r in
             encoding.one_hot_slots(df).orderBy("slot").collect()]
    assert slots == [(0, "a", "col_a"), (1, "infrequent", "col_infrequent")]


def test_cardinality_routes(spark):
    rows = []
    for i in range(600):
        rows.append((f"v{i % 49}", f"w{i % 50}", f"x{i % 499}", f"y{i % 500}", f"z{i % 500}"))
    df = spark.createDataFrame(rows, "a string, b string, os_name string, city_or_location_name string, "
                                     "customer_no string")
    out = {r["column_name"]: (r["level"], r["route"]) for r in encoding.cardinality_routes(
        df, ["a", "b", "os_name", "city_or_location_name", "customer_no"]).collect()}
    assert out["a"] == ("low", "one_hot")
    assert out["b"] == ("medium", "drop")
    assert out["os_name"] == ("medium", "target")
    assert out["city_or_location_name"] == ("high", "target")
    assert out["customer_no"] == ("high", "drop")


def test_encoder_handles_unseen_and_case(spark):
    train = [(f"k{i}", "Corporate" if i % 2 else "CORPORATE", float(i), i % 2) for i in range(40)]
    df = spark.createDataFrame(train, "correlative_no string, seg string, x double, label int")
    enc = encoding.fit_encoder(df)
    new = spark.createDataFrame([("n1", "unseen", None, 0)], "correlative_no string, seg string, x double, label int")
    row = enc.transform(new).first()
    names = enc.feature_names
    vec = row["features"].toArray()
    assert vec[names.index("x")] == 19.5
    assert sum(vec[names.index(n)] for n in names if n.startswith("seg_")) == 0.0


def test_entity_features_with_a_hot_customer(spark, monkeypatch):
    """One customer owns half of all rows; the table equals a plain count for every transaction."""
    rng = np.random.default_rng(8)
    rows = [(f"T{i:04d}", ["train", "train", "validation", "test"][i % 4], int(rng.random() < 0.2),
             "hot" if i % 2 else [None, *map(str, range(40))][rng.integers(41)], str(rng.integers(9))) for i in range(800)]
    df = spark.createDataFrame(rows, "correlative_no string, split string, label int, customer_no string, device_hash_no string")
    monkeypatch.setattr(features, "HOT_PARTS", 4)  # only that customer is hot
    got = {r.correlative_no: r for r in features.entity_feature_table(df, entities=("customer_no", "device_hash_no")).collect()}
    assert len(got) == 800
    for key, split, label, *values in rows:
        r = got[key]
        assert (r.split, r.label) == (split, label)
        for place, entity in ((3, "customer_no"), (4, "device_hash_no")):
            same = [x for x in rows if x[place] == values[place - 3]]
            train = [x[2] for x in same if x[1] == "train"]
            assert r[f"{entity}_freq"] == sum(x[1] == split for x in same)
            assert (r[f"{entity}_total_count"], r[f"{entity}_fraud_count"]) == (len(train), sum(train))
            assert r[f"{entity}_fraud_rate"] == (sum(train) / len(train) if train else 0)
