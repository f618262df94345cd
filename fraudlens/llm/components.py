"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage


def _hang(pairs: DataFrame) -> DataFrame:
    """Every ``a`` with its neighbours ``b`` and the least of them, ``m``.

    Least neighbours are aggregated before the join, so a document with very
    many links is never gathered in one task: the join may split it.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and the smallest id ``b`` that it reaches, for every linked document but those smallest ones.

    ``links`` has bigint columns ``a`` and ``b``. Each round hangs every
    neighbour of a document, first the larger ones and then the smaller ones,
    on its least neighbour, which halves long chains, until only stars are
    left. Rounds are stored, so a lost executor costs one round at most.
    """
    links = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return links
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smaller = _hang(larger)
        links = cut_lineage(smaller.select("a", F.col("m").alias("b")).unionByName(
            smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
