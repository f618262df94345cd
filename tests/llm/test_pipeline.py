"""The whole pipeline and every corpus job on small tables. All texts, secrets and names are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import decontamination, jobs
from fraudlens.llm.near_duplicates import drop_near_duplicates
from fraudlens.llm.secret_scan import redact

SECRET = "password: hunter2hunter2"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "en", "ing", "o"])
                    for _ in range(n))


ITEM = prose(900, 20)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3], 42: f"{prose(42)} {ITEM} {prose(43)}", 43: f"{prose(44)} {SECRET} {prose(45)}",
              44: None, 45: "", 46: " \n ", 47: "spam ham " * 300, 48: prose(48, 30_000), 49: "x" * 50_000}
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), True, "own") for i, t in texts.items()]
    rows += [(None, prose(70), "en", "a", 1, False, "own"), (5, prose(71), "en", "b", 1, False, "own"), rows[7]]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, _spans string")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i != 47), int(i % 5 == 0)) for i in texts], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_rows_and_their_columns(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert set(documents.columns) <= set(rows[0].asDict())
    found = [r.doc_id for r in rows]
    # One of three copies, no benchmark passage, no empty or repeating text.
    assert {3, 40, 41} & {*found} == {3} and not {42, 44, 45, 46, 47, 49} & {*found}
    assert found.count(7) <= 1 and all(r._spans == "own" and r.kept is not None for r in rows)
    assert all(SECRET not in r.text for r in rows)


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


@pytest.mark.parametrize("job", [
    jobs.document_quality_scores, jobs.benchmark_contamination, jobs.document_toxicity, jobs.near_duplicate_groups,
    jobs.document_likelihoods, jobs.source_mixture, jobs.document_token_counts, jobs.document_secrets, jobs.document_quality_rules,
    jobs.pseudonymised_documents, jobs.aligned_tokenizers, jobs.documents_without_repeats])
def test_jobs_return_every_document(spark, tables, job):
    ids = lambda df: sorted(r[0] or -1 for r in df.select("doc_id").collect())
    assert ids(job(spark, tables)) == ids(spark.read.parquet(f"{tables}/documents.parquet"))


def test_rows_are_judged_by_their_own_text(spark, tables):
    rows = [(1, f"{ITEM} x"), (1, prose(1)), (None, f"y {ITEM}"), (None, prose(2)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("_gone", F.lit(1))
    left = decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    assert {r.text for r in left.collect()} == {prose(1), prose(2), None}


def test_own_columns_stay(spark):
    docs = spark.createDataFrame([(1, f"a {SECRET} b")], "doc_id bigint, text string")
    docs = docs.selectExpr("*", *[f"'own' AS `{c}`" for c in ("_spans", "_known", "spans", "known", "document", "_key", "bits")])
    for df in (redact(docs), drop_near_duplicates(docs)):
        row = df.first()
        assert df.columns == docs.columns and {*row[2:]} == {"own"}
    assert redact(docs).first().text == "a [SECRET] b"


def test_short_items_with_a_fifth_of_words_replaced():
    words = [f"w{i}" for i in range(12)]
    rng = random.Random(1)
    for size in range(5, 13):
        passages = decontamination.Passages([7], [" ".join(words[:size])], 13, 0.8)
        for _ in range(40):
            text = words[:size]
            for i in rng.sample(range(size), size // 5):
                text[i] = "other"
            text = ["before", *text, "after"]
            hashes = decontamination.word_hashes([" ".join(text).encode()])[0]
            assert passages.found(hashes, decontamination.np.array([0, len(text)])) == [(0, 0)], text
    # One word more than the rule allows.
    hashes = decontamination.word_hashes([b"w0 x w2 x w4"])[0]
    assert decontamination.Passages([7], ["w0 w1 w2 w3 w4"], 13, 0.8).found(hashes, decontamination.np.array([0, 5])) == []


def test_several_blocks_find_the_same(spark, monkeypatch):
    items = [prose(i, 20) for i in range(900, 912)]
    docs = spark.createDataFrame([(i, f"{items[i]} and {items[i + 1]}") for i in range(11)] + [(20, prose(3))], "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 4)
    found = {r.doc_id: r["items"] for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == {i: [i, i + 1] for i in range(11)} | {20: []}
