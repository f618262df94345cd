import datetime as dt
import math


from fraudlens.operators import perturb

T0 = dt.datetime(2024, 3, 1, 9)


def _trx(spark):
    # Made-up customers, devices and beneficiaries for the rule tests.
    rows = [
        ("T1", 1, "C1", "D1", "I1", "B1", T0),
        ("T2", 2, "C1", "D1", "I2", "B1", T0 + dt.timedelta(hours=1)),
        ("T3", 3, "C1", "D2", "I2", None, T0 + dt.timedelta(hours=2)),
        ("T4", 4, None, "D9", "I9", "B9", T0),
        ("T5", 5, "C2", "D1", "I1", "B1", None),
        ("T6", 6, "C2", "D1", "I1", "B1", T0),
    ]
    return spark.createDataFrame(rows, "correlative_no string, rt_frd_jump_key long, customer_no string, "
                                       "device_hash_no string, connection_ip_no string, "
                                       "destination_account_no string, trx_dt timestamp_ntz")


def test_perturbation_is_repeatable(spark):
    rows = [(i, f"T{i}", f"{i}.5000", "APP", "USD", f"D{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "rt_frd_jump_key long, correlative_no string, trx_total_amt string, "
                                     "trx_origin_cd string, currency_cd string, device_hash_no string")
    a = perturb.messy_transactions(df.repartition(3)).orderBy("rt_frd_jump_key", "device_hash_no").collect()
    b = perturb.messy_transactions(df.repartition(5)).orderBy("rt_frd_jump_key", "device_hash_no").collect()
    assert a == b and len(a) >= 400
    assert any(r["device_hash_no"] is None for r in a)
    assert any(r["device_hash_no"] == "UNKNOWN_DEVICE_HASH_NO" for r in a)
    cases = spark.createDataFrame([(i, "FRAUD" if i % 2 else "GENUINE") for i in range(200)],
                                  "case_id long, result_type_cd string")
    varied = perturb.vary_outcomes(cases).collect()
    for r in varied:
        assert ("FRAUD" in r["result_type_cd"].upper()) == (r["case_id"] % 2 == 1 or "NOT" in r[1].upper())
