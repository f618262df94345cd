import numpy as np
from pyspark.sql import functions as F

from fraudlens.operators.ranking import exact_quantiles, ranked, running_sums


def test_ranked_matches_sorting(spark):
    rows = [(i, i % 3, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g int, v int").repartition(7)
    out = ranked(df, [F.col("v").desc(), F.col("id").asc()], ["g"], "r").collect()
    got = {(r["id"]): r["r"] for r in out}
    for g in range(3):
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
        for pos, r in enumerate(members, start=1):
            assert got[r[0]] == pos


def test_running_sums(spark):
    rows = [(i, i % 2, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "id int, g int, x double").repartition(5)
    out = running_sums(df, [F.col("id").asc()], {"cum": F.col("x")}, ["g"], "r").collect()
    for r in out:
        expect = sum(float(j) for j in range(r["id"] + 1) if j % 2 == r["g"])
        assert r["cum"] == expect


def test_exact_quantiles_match_numpy(spark):
    vals = [1.0, 2.0, 3.0, 10.0, 10.0, 4.5, float("nan"), None]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 7.0)], "g string, v double")
    out = {(r["g"], r["percentile"]): r["value"] for r in exact_quantiles(df, "v", [50.0, 90.0, 99.9], ["g"]).collect()}
    clean = [1.0, 2.0, 3.0, 10.0, 10.0, 4.5]
    for p in (50.0, 90.0, 99.9):
        assert abs(out[("a", p)] - np.percentile(clean, p)) < 1e-12
        assert out[("b", p)] == 7.0
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(small, "v", [50.0]).first()["value"] == 2.5
