"""Turn raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with the columns of ``docs``; the last one adds ``size``, ``source_size``,
``target`` and ``taken``, how much of each document the mix takes. Every stage's
result is written and read back before the next.

Null and empty texts fail the quality rules, so none gets further. Of rows repeated
in full one stays, as of all near duplicates. Rows without an id or with one that
others share are judged by their own texts. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, secret_scan
from fraudlens.session import cut_lineage, read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # The verdict's columns may be named like some of the documents' own.
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality_rules.judge(whole, jobs.trusted_documents(spark, tables_dir)).where("kept").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets within the texts."""
    return secret_scan.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose how many words of each document go into the mix; documents that give none are left out."""
    sized = docs.withColumn("size", mixing.text_size(F.col("text")))
    cuts = mixing.source_cuts(cut_lineage(sized.select("doc_id", "source", "size")))
    return mixing.mix_sources(sized, cuts).where("taken > 0")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scans", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
