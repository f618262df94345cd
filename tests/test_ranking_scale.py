"""Ranks and running sums stay exact when rows spread over many sampled ranges."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.ranking import ranked, running_sums

ROWS = 1_000_000


@pytest.mark.parametrize("partitions", ["7", "64"])
def test_every_row_ranked_once(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(ROWS).select(
            "id", F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 5).cast("string")).alias("g"),
            F.xxhash64("id").alias("v"), *[F.md5(F.concat(F.col("id").cast("string"), F.lit(str(k)))).alias(f"w{k}")
                                           for k in range(4)])
        out = ranked(rows, [F.col("v"), F.col("id")], ["g"])
        per_group = out.groupBy("g").agg(
            F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.min("rank").alias("lo"),
            F.max("rank").alias("hi")).collect()
        assert sum(r.n for r in per_group) == ROWS
        assert all(r.n == r.d == r.hi and r.lo == 1 for r in per_group)
        last = running_sums(rows, [F.col("v"), F.col("id")], {"s": F.lit(2)}, rank_name="r")
        assert last.where("s = 2 * r").count() == ROWS
        assert last.agg(F.max("r"), F.countDistinct("r")).first() == (ROWS, ROWS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
