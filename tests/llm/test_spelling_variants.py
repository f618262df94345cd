"""Spelling variants against a plain computation over all pairs. All words are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from fraudlens.llm.acceptor import Acceptor
from fraudlens.llm.spelling_variants import group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up(seed: int, n: int, letters: str = "abü", longest: int = 9) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, longest))) for _ in range(n)})


def test_acceptor_lists_each_pair_once():
    for seed in range(5):
        words = made_up(seed, 150)
        found = [frozenset((words[i], words[j])) for i, j in Acceptor(words).one_edit_pairs()]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset(p) for p in combinations(words, 2) if one_edit(*p)}
    assert list(Acceptor([]).one_edit_pairs()) == []


def test_near_words_cover_all_partitions(spark):
    words = made_up(9, 400) + ["x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")).collect()
    pairs = [(r.word, r.near) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {p for a, b in combinations(words, 2) if one_edit(a, b) for p in ((a, b), (b, a))}


def test_forms_and_roots(spark):
    rng = random.Random(3)
    pool = made_up(4, 60, "abcé", 8)
    texts = [" ".join(rng.choices(pool, [1.3**-i for i in range(len(pool))], k=80)) for _ in range(40)]
    texts += [None, "", "Word WORD wörd-word word Words words x" * 3, "a" * 5000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 AS word", "2 AS n").repartition(3)
    counts = Counter()
    for t in texts:
        word = ""
        for c in (t or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                counts[word] += 1
                word = ""
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(form.values())
    expected = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in group_variants(docs).collect()} == expected
    assert group_variants(docs.where("false")).count() == 0
