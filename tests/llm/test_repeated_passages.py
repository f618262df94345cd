"""Removal of repeated passages against a plain computation. All texts are made up for the tests."""

import random

import pytest

from fraudlens.llm.repeated_passages import remove_repeated_passages


def plain(rows, length):
    """What is left of each document, by looking at every window of the corpus in order."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [1, 5, 20])
def test_equals_plain_computation(spark, length):
    rng = random.Random(length)
    prose = lambda n: " ".join(rng.choice(["ka", "lo", "mi", "te", "ürg", "sel x"]) + str(rng.randrange(40)) for _ in range(n))
    passage = prose(30)
    texts = [prose(rng.randrange(80)) for _ in range(40)] + [prose(9) + "\n" + passage + "\t" + prose(9) for _ in range(20)]
    texts += [texts[3], texts[3], "same " * 70, "a b " * 50, None, "", " \n ", prose(6000), passage[3:]]
    rng.shuffle(texts)
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(None, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS pack", "'x' AS kept").repartition(5)
    found = [tuple(r) for r in remove_repeated_passages(docs, length).collect()]
    assert sorted(found, key=str) == plain(rows, length)


def test_empty_table_and_repeated_rows(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 25]
    assert remove_repeated_passages(docs.where("false")).count() == 0
