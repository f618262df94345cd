"""Token alignment against a plain walk over the bytes of each text. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm import tokenizer_alignment
from fraudlens.llm.incidence import Incidence
from fraudlens.llm.tokenizer_alignment import add_link_counts, align_documents, paths

ODD = [None, "", " ", "  two  spaces ", "a\n\n b\t c", "<|endoftext|> <s> x</s>", "naïve façade ümlaut 漢字 🙂🙃", "a▁b c", "it's 12,345.67 -- ok?!",
       "x" * 300, " \x00 \x1f y", "  z  q", "½ ² x² don't 'tis"]


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["the ", "Straße ", "retion", "onble ", ", ", "\n", "42", " (", "é", "_", "  "]) for _ in range(60))


def plain(texts):
    """Tokens, groups and links of every text, from the whole text at once."""
    path_a, path_b = paths(None, None)
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    of, out = tokenizer_alignment.byte_level_bytes(), []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, links, i, k = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            j, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, ids_a[i:j]))}|{','.join(map(str, ids_b[k:m]))}")
            links.append((ids_a[j - 1], ids_b[m - 1]))
            i, k = j, m
        out.append((ids_a, ids_b, groups, links))
    return out


def test_documents_equal_plain_walk(spark, monkeypatch):
    texts = ODD + [prose(i) for i in range(40)] + [prose(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS groups", "2 AS _row")
    known = plain(texts)
    count = Counter(link for *_, links in known for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for common in (10, 1_000_000):  # with most pairs joined, and with none
        monkeypatch.setattr(tokenizer_alignment, "COMMON", common)
        rows = {r.doc_id: r for r in add_link_counts(align_documents(docs.repartition(3))).collect()}
        assert len(rows) == len(texts)
        for i, (a, b, groups, links) in enumerate(known):
            assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups, rows[i].n_links) == (len(a), len(b), len(groups), len(links)), texts[i]
            assert rows[i].groups == ";".join(groups)
            assert rows[i].count_sum == sum(count[x] for x in links)
            assert rows[i].n_best == sum(count[x] == most[x[1]] for x in links)
    assert add_link_counts(align_documents(docs.where(F.lit(False)))).count() == 0


def test_products_equal_dense_matrices():
    rng = np.random.default_rng(1)
    first = rng.integers(0, 9, (2, 7))
    last = first + rng.integers(0, 4, (2, 7))
    dense = [np.array([[f <= c < t for c in range(12)] for f, t in zip(a, b, strict=True)]) for a, b in zip(first, last, strict=True)]
    a, b = (Incidence.ranges(f, t, 12) for f, t in zip(first, last, strict=True))
    rows, columns = a.product(b.transposed())
    assert list(zip(rows.tolist(), columns.tolist(), strict=True)) == list(zip(*map(np.ndarray.tolist, np.nonzero(dense[0].astype(int) @ dense[1].T)), strict=True))
