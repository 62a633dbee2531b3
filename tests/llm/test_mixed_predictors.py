"""The mixed bit predictors against plain loops, on words made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import scoring

LONG = b"x" * 60
WORDS = {b"": 9, b"a": 5, b"ab": 0, b"abc": 2, b"abd": 1, b"a\x00": 3, b"b": 7, "ü".encode(): 4, LONG + b"1": 2, LONG + b"2": 6, LONG: 1}


def word_bits(word: bytes) -> str:
    return "".join(f"{b:08b}" for b in word + b" ")


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(4)
    return WORDS | {bytes(rng.choice(list(b"abst"), rng.integers(1, 7))): int(rng.integers(0, 9)) for _ in range(150)}


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_histories_count_all_words_that_begin_alike(spark, words, most):
    table = spark.createDataFrame([(bytearray(w), n) for w, n in words.items()], "word binary, n long").repartition(3)
    blocks = scoring.sort_words(table, most).cache()
    edges, seen = scoring.join_edges(blocks), 0
    spelled = {word_bits(w): n for w, n in words.items()}
    for row in blocks.collect():
        block = scoring.Block(bytes(row.words), bytes(row.counts), *edges[row.place])
        histories, first = block.histories(), 0
        for word in block.words:
            bits, seen = word_bits(word), seen + 1
            for at in range(len(bits)):
                want = sum(n for b, n in spelled.items() if b[:at] == bits[:at]) if at <= 8 * scoring.BEGINNING else words[word]
                assert histories[at % 8, first + at // 8] == want, (word, at)
            first += len(word) + 1
    assert seen == len(words)


def test_probability_is_the_mixed_predictions_product():
    rng = np.random.default_rng(2)
    found = sorted(WORDS, key=lambda w: w + b" ")
    none = np.zeros(0, np.int64)
    block = scoring.Block(b" ".join(found) + b" ", np.array([WORDS[w] for w in found]).tobytes(), none, none)
    model = scoring.Mixer(*rng.integers(0, 40, (2, scoring.SLOTS)).astype(float))
    model.weights = rng.uniform(0, 0.6, model.weights.shape).astype(np.float32)
    model.seen = rng.uniform(0, 50, model.seen.shape)
    histories, slots = block.histories(), [s for _, s in scoring.bits(block.words)]
    got, first = model.log10(block), 0
    for word, score in zip(found, got):
        want = 0.0
        for at, bit in enumerate(map(int, word_bits(word))):
            byte, k = first + at // 8, at % 8
            same = histories[k + 1, byte]
            other = histories[k, byte] - same
            ones, zeros = (same, other) if bit else (other, same)
            gate = 2 * min(math.ceil(math.log2(same + other + 1)), 15) + (min(same, other) > 0)
            says = [*model.odds[slots[k][:, byte]], math.log((ones + 0.05) / (zeros + 0.05))]
            mixed = max(-10.0, min(10.0, sum(w * x for w, x in zip(model.weights[gate], says))))
            zeros, ones, less, more = model.seen[:, gate, round((mixed + 10) * 2)] + 0.5
            p = 1 / (1 + math.exp(-mixed - math.log(ones / zeros * less / more)))
            want += math.log10(p if bit else 1 - p)
        assert score == pytest.approx(want, rel=1e-4)
        first += len(word) + 1


def test_frequent_words_keep_about_their_share(spark):
    docs = spark.createDataFrame([(i, "sun " * 3 + f"moon star{i}") for i in range(300)] + [(-1, "sun"), (-2, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score(docs, F.col("doc_id") < 0, prior=1e9).where("doc_id < 0").collect()}
    assert 10 ** (got[-1] - got[-2]) == pytest.approx(0.5, abs=0.1)
