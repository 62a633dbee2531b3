"""Removal of repeated passages, against plain searches on small texts."""

import hashlib
import random

import numpy as np
import pytest

from rillet.llm import repeats


def plain(rows: list[tuple], length: int) -> dict:
    """What remains of each document, by a set of all strings seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(text[i:i + length])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()) if len(text) else 0
        out[doc_id] = (len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("letters,size", [(1, 40), (2, 300), (3, 301), (50, 302), (2, 1), (4, 2), (4, 3), (4, 4)])
def test_suffix_ranks_order_all_suffixes(letters, size):
    rng = np.random.default_rng(size)
    s = rng.integers(1, letters + 1, size)
    ranks = repeats.suffix_ranks(s, size)
    assert list(np.argsort(ranks)) == sorted(range(size), key=lambda i: tuple(s[i:]))


def test_bounded_ranks_keep_equal_prefixes_together():
    s = np.tile(np.random.default_rng(1).integers(1, 3, 37), 20)
    order = np.argsort(repeats.suffix_ranks(s, 5), kind="stable")
    heads = [tuple(s[i:i + 5]) for i in order if i + 5 <= len(s)]
    assert sum(a != b for a, b in zip(heads, heads[1:])) == len(set(heads)) - 1


@pytest.mark.parametrize("length", [16, 57, 100])
def test_equals_plain_search(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(3, 60))) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(passages) if rng.random() < 0.6 else word() for _ in range(rng.randint(0, 12))))
            for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x" * 5000), (203, "x" * 99), (204, "ab" * 700), (205, rows[3][1]), (None, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, sum(x.length for x in r.removed), len(r.removed), bytes(r.kept))
           for r in repeats.drop_repeats(docs, length).collect()}
    want = plain([(-1 if i is None else i, t) for i, t in rows], length)
    want[None] = want.pop(-1)
    assert got == want


def test_long_texts_are_cut_into_blocks(spark, monkeypatch):
    rng = random.Random(5)
    unit = "".join(rng.choice("abcdefgh ") for _ in range(700_000))
    rows = [(1, unit), (2, unit[300_000:] + "end")]
    got = {r.doc_id: r for r in repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].removed == [] and bytes(got[2].kept) == b"end"


def test_odd_tables(spark):
    rows = [(1, "a" * 120, 1, 2), (1, "a" * 120, 3, 4), (1, "b" * 99, 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key int, n int").coalesce(1)
    got = sorted((r.n_bytes, sum(x.length for x in r.removed)) for r in repeats.drop_repeats(docs).collect())
    assert got == [(99, 0), (120, 119), (120, 119)]
    assert repeats.drop_repeats(docs.limit(0)).collect() == []


def test_digests_of_documents(spark, tmp_path):
    text = "No one had seen the lighthouse keeper since the storm, and nobody in the village dared to climb the rock alone. "
    rows = [(7, text + "First."), (9, "Second. " + text), (11, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.deduplicate_documents(spark, str(tmp_path)).collect()}
    assert got == {i: (n, gone, runs, hashlib.sha256(kept).hexdigest()) for i, (n, gone, runs, kept) in plain(rows, 100).items()}
