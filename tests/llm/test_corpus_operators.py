"""Each corpus operator against a plain computation on small, partly odd rows. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import (
    decontamination,
    elias_fano,
    language_model,
    mixing,
    near_duplicates,
    preference_quality,
    quality_rules,
    secret_scan,
    surrogates,
    token_counts,
    toxicity,
)
from fraudlens.llm.components import connected_components
from fraudlens.llm.text import word_hashes

WORDS = [a + b + c for a in ("ka", "lo", "mi", "te") for b in ("ran", "sul", "vet") for c in ("", "ing", "o")]
ODD = [None, "", " \n\t ", "one", "ü" * 40, "same same " * 200, "\x0b".join("abc")]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i) for i in range(60)] + [prose(1), prose(1) + " end", "| x &&& " * 30]
    rows = [(i, t, ["a", "b", None][i % 3], i) for i, t in enumerate(texts)] + [(5, ODD[5], None, 5)]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint").withColumn(
        "_row", F.lit(1)).withColumn("spans", F.lit("x")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_mix_meets_targets(spark, docs, empty):
    sized = docs.withColumn("size", mixing.text_size(F.col("text")))
    cuts = mixing.source_cuts(sized)
    rows = mixing.mix_sources(sized, cuts).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] - 2 < taken[s] <= target[s] for s in target)
    assert mixing.mix_sources(empty, mixing.source_cuts(empty)).count() == 0


def test_targets_stop_at_limit(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 10), ("c", 1)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(totals, (1, 2, 3), 3).collect()}
    assert found["c"] == 3 and found["a"] == pytest.approx(6) and found["b"] == pytest.approx(12)


def test_rule_counts(docs, empty):
    out = quality_rules.judge(docs, docs.where("doc_id between 7 and 50").select("doc_id")).collect()
    for r in out:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    kept = {r.doc_id for r in out if r.kept}
    assert set(range(7, 67)) <= kept and 69 not in kept and not kept & set(range(7))
    assert quality_rules.judge(empty, empty.select("doc_id")).count() == 0


def test_few_random_strings_are_kept(spark):
    # Made-up p-values: one random string, ten of them, and many identifiers without any.
    values = [(0, 0.2)] + [(1, i / 10 + 0.06) for i in range(10)] + [(2, 0.06 + i / 1000) for i in range(100)]
    found = spark.createDataFrame([([v],) for v in values], "candidates array<struct<class int, p double>>")
    cuts = secret_scan.length_cuts(found)
    assert cuts[0] == cuts[1] == 0.05 and cuts[2] > 0.15


def test_known_secrets_and_random_strings(spark, empty):
    rng = random.Random(4)
    key = "".join(rng.choice(secret_scan.ALPHABETS["alnum"]) for _ in range(40))  # made up
    rows = [(1, f"Ünï password = 'abc123def' {key} x"), (2, "AKIA" + "B7" * 9 + " token: ab secret=" + "0f" * 20), (3, None)]
    rows += [(10 + i, "".join(rng.choice(secret_scan.ALPHABETS["alnum"]) for _ in range(40))) for i in range(60)]
    rows += [(100 + i, f"my_long_function_name_{i:03d}_again_and_again") for i in range(20)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1] == [("assign", 4, 25), ("random", 27, 67)]
    assert [k for k, *_ in found[2]] == ["access", "assign", "hex"] and found[3] == []
    assert sum(bool(found[10 + i]) for i in range(60)) > 50 and not any(found[100 + i] for i in range(20))
    hidden = secret_scan.redact(spark.createDataFrame(rows[:3], "doc_id bigint, text string")).collect()
    assert "abc123def" not in hidden[0].text and hidden[2].text is None
    assert secret_scan.scan(empty).count() == 0


def test_surrogates_agree_and_differ(spark, docs, empty):
    # Made-up persons and numbers.
    rows = [(1, "Mr. Jon Doe, +1 (603) 555-8791, jo@x.example.com"), (2, "mail JO@x.example.com or +1 603 555 8791"),
            (3, "Frau Doe 10.1.2.3, bo@x.example.com"), (4, None)]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "key").collect()}
    mails = [re.findall(r"\S+@\S+", out[i].text)[0] for i in (1, 2, 3)]
    assert mails[0] == mails[1] != mails[2] and mails[0].split("@")[1] == mails[2].split("@")[1]
    digits = [re.sub(r"\D", "", re.search(r"\+1[\d ()-]+", out[i].text)[0]) for i in (1, 2)]
    assert digits[0] == digits[1] != "16035558791"
    assert not re.search("Doe|603|10.1.2.3|@x", " ".join(out[i].text for i in (1, 2, 3))) and out[4].text is None
    same = surrogates.replace_personal_data(docs, "key")
    assert same.where("n_replaced = 0").count() == docs.count() and surrogates.replace_personal_data(empty, "k").count() == 0


def test_surrogates_stay_distinct_in_a_small_space(spark):
    rows = spark.range(10, 60).select(F.lit("social").alias("kind"), F.col("id").cast("string").alias("plain"))
    one = [r.new for r in surrogates.distinct_surrogates(rows.where("plain % 10 < 4"), "key").collect()]
    assert len(set(one)) == 20


def test_token_counts_equal_library(docs, empty):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "a<|endoftext|>b", "don't  stop \n\n x", "日本語 ½  x", " y" * 1_200_000]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.count_tokens(docs).count() == docs.count() and token_counts.count_tokens(empty).count() == 0


def test_benchmark_with_replaced_words(spark, empty):
    item = prose(1000, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [prose(1, 50) + " " + " ".join(item), " ".join(changed), " ".join(item[:8]) + " " + prose(2, 90), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    found = {r.doc_id: r["items"] for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == {0: [7], 1: [7], 2: [], 3: [], 4: []}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.benchmark_overlaps(docs, bench.where("false")).where("contaminated").count() == 0
    assert decontamination.benchmark_overlaps(empty, bench).count() == 0


def test_passages_with_a_fifth_of_words_replaced_are_found():
    for size, replaced in ((13, 2), (15, 3), (16, 3), (18, 3), (20, 4)):
        words = [f"w{i}" for i in range(size)]
        passages = decontamination.Passages([7], [" ".join(words)], 13, 0.8)
        places = list(combinations(range(size), replaced))
        texts = [" ".join(f"x{i}" if i in gone else w for i, w in enumerate(words)).encode() for gone in places]
        hashes, sizes = word_hashes(texts)
        found = passages.found(hashes, np.concatenate(([0], np.cumsum(sizes))))
        assert len(found) == len(places)


def test_near_duplicates_keep_other_texts_under_one_id_or_none(spark):
    # Made-up documents: ids are missing or shared by different texts.
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3)), (4, prose(3)), (5, prose(3)),
            (6, prose(6)), (6, prose(7)), (6, prose(7))]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], rows[1], rows[4], rows[6], rows[7]])


def test_components_of_large_ids(spark):
    top = 2**63 - 1
    links = spark.createDataFrame([(top - i, top - i - 1) for i in range(5)], "a bigint, b bigint")
    assert {r.b for r in connected_components(links).collect()} == {top - 5}


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = near_duplicates.duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: r.bits & (2**64 - 1) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along links
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == root
    left = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left) == sorted(set(root.values())) and near_duplicates.duplicate_groups(empty).count() == 0


def test_every_threshold_plan_finds_all_close_prints():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, 40, np.uint64)
    prints = np.unique(np.concatenate([centre] + [centre ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for _ in range(9)]))
    for parts, thresholds in ((2, (2, 1)), (3, (1, 1, 0)), (5, (0,) * 5)):
        cut = near_duplicates.correlated_parts(prints, parts)
        met = set()
        for bits, t in zip(cut, thresholds, strict=True):
            groups = {}
            for row, key in zip(*near_duplicates.probe_keys(prints, bits, t), strict=True):
                groups.setdefault(int(key), set()).add(int(row))
            met |= {(a, b) for g in groups.values() for a in g for b in g if a < b}
        close = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
                 if int(prints[a] ^ prints[b]).bit_count() <= 4}
        assert close <= met


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for n, top in ((1, 0), (3, 2**40), (5000, 10**9), (70_000, 10**5)):
        values = np.sort(rng.integers(0, top + 1, n))
        assert (elias_fano.decode(elias_fano.encode(values), np.arange(n)) == values).all()


def test_likelihoods(docs, empty):
    model, counts = language_model.train(docs)
    scored = {r.doc_id: r for r in language_model.score(docs.select("doc_id", "text"), model, counts).collect()}
    seen = Counter(w for r in docs.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), None])
    total = sum(seen.values())
    for r in docs.where("doc_id != 5").collect():
        words = [*re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), None]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert scored[r.doc_id].base_score == pytest.approx(base) and scored[r.doc_id].n_tokens == len(words)
    assert scored[8].score > scored[8].base_score  # longer n-grams fit text that was seen better
    untrained, none = language_model.train(empty)
    assert {r.n_known for r in language_model.score(docs.select("doc_id", "text"), untrained, none).collect()} == {0}


def test_likelihoods_keep_rare_ngrams_of_large_corpora(spark):
    # Made-up filler of 42 million words around three words that are seen twice.
    filler = spark.range(0, 42, 1, 8).select(F.expr("repeat('a ', 1000000)").alias("text"))
    model, _ = language_model.train(filler.union(spark.createDataFrame([("kavet losul miran",)] * 2, "text string")))
    trie = model.trie()
    hashes, position = language_model.tokens(["kavet losul miran"])
    assert all((places[level:] >= 0).all() for level, places in enumerate(trie.places(trie.words(hashes), position)))


def test_likelihoods_of_longer_ngrams(spark):
    texts = ["x y z", "x y z", "x y w", "q y z", "q y w"]  # made up for the test
    model, _ = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    trie = model.trie()
    hashes, position = language_model.tokens(["x y z"])
    words = trie.words(hashes)
    got = trie.scores(trie.places(words, position), position, trie.probs(0, words))
    # By hand: z is 3 of 20 tokens; "y z" 3 of 5 and "y w" 2 of 5 after y; "x y z" 2 of 3 after "x y".
    single = 3.1 / (20 + 0.1 * 7)
    pair = 2.25 / 5 + (1 - 3.5 / 5) * single
    assert 10 ** got[2] == pytest.approx(1.25 / 3 + (1 - 1.25 / 3) * pair, rel=0.01)


def test_classifiers_on_held_out_rows(spark, docs):
    rows = [(i, prose(i, 80) if i % 3 else " | ".join(prose(i, 40).split()), int(i % 3 > 0)) for i in range(150)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    out = preference_quality.score_quality(data.select("doc_id", "text"), data.where("doc_id < 90").select("doc_id", "label"))
    seen = out.join(data.select("doc_id", "label"), "doc_id").where("doc_id >= 90").collect()
    assert np.mean([r.predicted == r.label for r in seen]) > 0.9
    plain = docs.select("doc_id", "text")
    none = data.where("false").select("doc_id", "label")
    assert {r.score for r in preference_quality.score_quality(plain, none).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(plain, none).collect()} == {0.0}

    # "vileword" stands in for toxic wording.
    rows = [(i, prose(i, 60) + (" vileword nastyword " + prose(i + 1, 20)) * 2 * (i % 2), i % 2) for i in range(160)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    out = toxicity.score_toxicity(data.select("doc_id", "text"), data.where("doc_id < 100").select("doc_id", "label"))
    seen = out.join(data.select("doc_id", "label"), "doc_id").where("doc_id >= 100").collect()
    assert np.mean([r.predicted == r.label for r in seen]) > 0.9


def test_mix_joins_large_and_small_sources_alike(spark):
    # One source holds a third of the rows; too many others are small for all to be large.
    rows = [(i, "hot" if i % 3 == 0 else None if i % 3 == 1 else f"s{i}", i % 7) for i in range(1500)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(sized, mixing.source_cuts(sized)).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1500))
    taken, size = Counter(), Counter()
    for r in mixed:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
    assert all(r.source_size == size[r.source] and r.target - 1 <= taken[r.source] <= r.target + 1e-6 for r in mixed)
