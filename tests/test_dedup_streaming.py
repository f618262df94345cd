import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fraudlens.operators import dedup


def test_latest_case_prefers_open_then_latest(spark):
    rows = [(1, "T1", dt.datetime(2024, 1, 5), "GENUINE"), (2, "T1", None, "FRAUD"),
            (3, "T2", dt.datetime(2024, 1, 5), "A"), (4, "T2", dt.datetime(2024, 1, 5), "B"),
            (5, None, None, "X")]
    cases = spark.createDataFrame(rows, "case_id long, correlative_no string, closing_date timestamp_ntz, "
                                        "result_type_cd string")
    got = {r["correlative_no"]: (r["case_id"], r["cases"]) for r in dedup.latest_case(cases).collect()}
    assert got == {"T1": (2, 2), "T2": (4, 2)}


def test_labelled_join(spark):
    trx = spark.createDataFrame(
        [(1, "T1", " 1 ", "s1"), (2, "T1", "0", "s1"), (3, "T2", "TRUE", "s2"), (3, "T2", "TRUE", "s2"),
         (4, None, "1", "s4")],
        "rt_frd_jump_key long, correlative_no string, fraud_ind string, session_id string")
    cases = spark.createDataFrame([(9, "T1", "s1-case", None, "FRAUD"), (8, "T9", "x", None, "FRAUD")],
                                  "case_id long, correlative_no string, session_id string, "
                                  "closing_date timestamp_ntz, result_type_cd string")
    out = {r["correlative_no"]: r for r in dedup.labeled_transactions(trx, cases).collect()}
    assert set(out) == {"T1", "T2"}
    assert out["T1"]["label"] == 0 and out["T1"]["rt_frd_jump_key"] == 2 and out["T1"]["case_id"] == 9
    assert out["T1"]["session_id_ecm"] == "s1-case"
    assert out["T2"]["label"] == 1 and out["T2"]["case_id"] is None
    assert "fraud_ind" not in out["T1"] and "result_type_cd" not in out["T1"]


def _feed_rows():
    # Invented deliveries: T1 re-sent with a new flag, T2 delivered twice as an exact copy, one null key.
    t0 = dt.datetime(2024, 1, 1, 10)
    return [
        (1, "T1", "0", "C1", "D1", "10.0", t0),
        (2, "T2", "0", "C1", "D1", "20.0", t0 + dt.timedelta(minutes=1)),
        (2, "T2", "0", "C1", "D1", "20.0", t0 + dt.timedelta(minutes=1)),
        (3, None, "1", "C2", "D2", "5.0", t0 + dt.timedelta(minutes=2)),
        (4, "T3", "0", "C1", "D2", "7.0", t0 + dt.timedelta(minutes=3)),
        (5, "T1", "1", "C1", "D1", "10.0", t0 + dt.timedelta(hours=5)),
    ]


SCHEMA = ("rt_frd_jump_key long, correlative_no string, fraud_ind string, customer_no string, "
          "device_hash_no string, trx_total_amt string, ingested_at timestamp_ntz")


def _write_feed(spark, folder, rows, index, keys):
    df = spark.createDataFrame(rows, SCHEMA)
    df.where(F.col("rt_frd_jump_key").isin(*keys)).coalesce(1).write.parquet(f"{folder}/part{index}")
