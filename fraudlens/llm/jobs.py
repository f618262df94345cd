"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    preference_quality,
    quality_rules,
    repeated_passages,
    secret_scan,
    surrogates,
    token_counts,
    tokenizer_alignment,
    toxicity,
)
from fraudlens.session import cut_lineage, read_table


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources, weighted 1, 2, 3 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", mixing.text_size(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sizes, mixing.source_cuts(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the keep verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, trusted_documents(spark, tables_dir)).drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of known shape."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(kind) for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = near_duplicates.duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def held_out(part: int):
    """True for the documents whose labels or texts nothing is learnt from: one in ``part`` by the CRC of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % part == 0


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out(10).alias("held_out"), "text")
    model, counts = language_model.train(docs.where("not held_out"))
    scored = language_model.score(docs, model, counts).withColumn("train_tokens", F.lit(model.total).cast("bigint"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """All documents with their ``held_out`` mark, and the labels of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out(5).alias("held_out"), "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5)).select("doc_id", F.col(label).alias("label"))
    return docs, labels


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from preferences between labelled ones."""
    return preference_quality.score_quality(*_labelled(spark, tables_dir, "quality"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled ones."""
    return toxicity.score_toxicity(*_labelled(spark, tables_dir, "toxic"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key comes from the setting ``spark.fraudlens.surrogateKey``; keep it secret.
    Without it a random one is drawn, and no two runs give the same surrogates.
    """
    key = spark.conf.get("spark.fraudlens.surrogateKey", None) or secrets.token_hex(32)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many go as repeated passages of 20 words or more, and a digest of those left."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its linked pairs are in the corpus."""
    aligned = tokenizer_alignment.align_documents(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return tokenizer_alignment.add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
