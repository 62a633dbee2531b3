"""Scoring documents with a language model that mixes hashed-context bit predictors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy
from itertools import repeat
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.session import new_work_dir, read_table, ship_package

#: Lengths, in bytes, of the hashed contexts before a bit's byte; contexts end at the start of the word.
ORDERS = (1, 2, 3, 5)
SLOT_BITS = 18
SLOTS = len(ORDERS) << SLOT_BITS
#: Predictors: one for each order, and the counts of the words that begin like this one.
INPUTS = len(ORDERS) + 1
#: Sizes (powers of two) of those counts, each for a split and for a one-sided history.
GATES = 32
SHORT = 6
#: Places of the refinement table, over the mixed prediction's log odds from -LIMIT to LIMIT.
LIMIT = 10
STEPS = 41
#: Bytes up to which words are told apart by what they begin with; what follows is one decision.
BEGINNING = 48
BLOCK_WORDS = 1 << 14
BLOCK_BYTES = 1 << 19


def bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes of the words: the bit, and its slot for every order.

    Every word ends with a space, so that its length is predicted as well.
    """
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    first = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(first, ends - first + 1)
    contexts, context = [], np.zeros(len(data), np.uint32)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[:-back] + np.uint32(1)
        context = context * np.uint32(0x01000193) + before * (place >= back)
        if back in ORDERS:
            contexts.append(context * np.uint32(0x85EBCA6B))
    contexts = np.array(contexts, np.uint32)
    table = np.arange(len(ORDERS), dtype=np.uint32)[:, None] << np.uint32(SLOT_BITS)
    for bit in range(8):
        known = (data.astype(np.uint32) >> np.uint32(8 - bit)) + np.uint32(1 << bit)
        slots = (contexts ^ (known * np.uint32(0x9E3779B1))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS)
        yield (data >> (7 - bit)) & 1, slots + table


def shared_bits(words: np.ndarray) -> np.ndarray:
    """How many leading bits each of the fixed-width byte strings shares with the one before it."""
    letters = words.view(np.uint8).reshape(len(words), BEGINNING)
    differ = letters[1:] ^ letters[:-1]
    at = (differ != 0).argmax(axis=1)
    first = differ[np.arange(len(at)), at]
    return np.where(first == 0, 8 * BEGINNING, 8 * at + 8 - np.ceil(np.log2(first + 1.0)).astype(int))


class Block:
    """Neighbouring words in byte order, each ended by a space, and how often training has them.

    ``before`` and ``after`` have, for each number of leading bits, how many training tokens of the
    blocks before and after begin like the first and the last word.
    """

    def __init__(self, words: bytes, counts: bytes, before: np.ndarray, after: np.ndarray):
        self.words, self.counts = words[:-1].split(b" "), np.frombuffer(counts, np.int64)
        self.before, self.after = before, after
        self.sizes = np.array([len(w) + 1 for w in self.words])
        self.beginnings = np.array([w[:BEGINNING] + b" " for w in self.words], f"S{BEGINNING}")
        self.shared = np.concatenate([[-1], shared_bits(self.beginnings)])

    def groups(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of leading bits: the words that share them with others, and their common count."""
        reach = np.maximum(self.shared, np.append(self.shared[1:], -1))
        reach[0] = max(reach[0], len(self.before) - 1)
        reach[-1] = max(reach[-1], len(self.after) - 1)
        inside = np.arange(len(reach))
        for depth in range(reach.max() + 1):
            inside = inside[reach[inside] >= depth]
            starts = np.flatnonzero(self.shared[inside] < depth)
            sums = np.add.reduceat(self.counts[inside], starts)
            if depth < len(self.before):
                sums[0] += self.before[depth]
            if depth < len(self.after):
                sums[-1] += self.after[depth]
            yield depth, inside, np.repeat(sums, np.diff(np.append(starts, len(inside))))

    def histories(self) -> np.ndarray:
        """Row ``k`` has, for every byte, the training tokens that begin like the word up to the byte's bit ``k``."""
        found = np.tile(np.repeat(self.counts, self.sizes), (9, 1))
        first = np.cumsum(self.sizes) - self.sizes
        for depth, inside, sums in self.groups():
            byte, bit = divmod(depth, 8)
            found[bit, first[inside] + byte] = sums
            if bit == 0 and byte:
                found[8, first[inside] + byte - 1] = sums
        return found

    def edges(self) -> tuple[bytes, bytes, list[int], list[int], int]:
        """First and last beginning, the counts of their leading bits down to their own, and the bits that both share."""
        first, last = [], []
        for _, inside, sums in self.groups():
            if inside[0] == 0:
                first.append(int(sums[0]))
            if inside[-1] == len(self.words) - 1:
                last.append(int(sums[-1]))
        first.append(int(self.counts[0]))
        last.append(int(self.counts[-1]))
        return self.beginnings[0], self.beginnings[-1], first, last, int(self.shared[1:].min(initial=8 * BEGINNING))


def _log_odds(zeros: np.ndarray, ones: np.ndarray, doubt: float) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + doubt) / (np.maximum(zeros, 0) + doubt)).astype(np.float32)


class Mixer:
    """Combines the predictors' log odds by weights, and refines the result by what followed before.

    The gate that picks the weights tells how many training tokens begin like the word so far, and
    whether all of them went on with the same bit. Both the weights and the refinement table are
    learned online, one batch of bits after the other.
    """

    def __init__(self, zeros: np.ndarray, ones: np.ndarray):
        self.odds = _log_odds(zeros, ones, 0.3)
        #: The same without one occurrence of a 0 or a 1: a word does not predict itself while learning.
        self.others = np.concatenate([_log_odds(zeros - 1, ones, 0.3), _log_odds(zeros, ones - 1, 0.3)])
        trust = np.repeat(np.minimum(np.arange(GATES // 2) / SHORT, 1), 2)[:, None]
        self.weights = np.hstack([np.repeat((1 - trust) * 0.3, len(ORDERS), axis=1), 0.5 + trust / 2]).astype(np.float32)
        #: Zeros, ones, expected zeros and expected ones.
        self.seen = np.zeros((4, GATES, STEPS))

    def _inputs(self, block: Block, own: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the eight bits of all bytes: the bit, its gate, and what the predictors say.

        ``own`` is how often the word itself is left out of the counts.
        """
        histories = block.histories()
        once = np.repeat(block.counts <= own, block.sizes)
        for k, (bit, slots) in enumerate(bits(block.words)):
            same, other = np.maximum(histories[k + 1] - own, 0), histories[k] - histories[k + 1]
            if own:  # the spelling of a word that occurs once goes with it
                hashed = np.where(once, self.others[slots + bit * np.uint32(SLOTS)], self.odds[slots])
            else:
                hashed = self.odds[slots]
            counted = _log_odds(other, same, 0.05) * np.where(bit == 1, 1, -1).astype(np.float32)
            size = np.minimum(np.ceil(np.log2(same + other + 1.0)).astype(int), GATES // 2 - 1)
            yield bit, 2 * size + (np.minimum(same, other) > 0), np.vstack([hashed, counted])

    def _mix(self, gate: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed log odds, and their place in the refinement table."""
        mixed = np.clip(sum(self.weights[gate, i] * x for i, x in enumerate(inputs)), -LIMIT, LIMIT)
        return mixed, gate * STEPS + np.rint((mixed + LIMIT) * ((STEPS - 1) / (2 * LIMIT))).astype(int)

    def learn(self, block: Block, rate: float = 0.01, parts: int = 1) -> None:
        """Every training token of the block counts, as if the model had been made without it.

        Only histories shorter than ``2 ** SHORT`` tokens change their weights. Longer ones reach
        beyond the block, whose words are neighbours and so all go on alike there.
        """
        times = np.repeat(block.counts, block.sizes).astype(np.float32)
        for bit, gates, predicted in self._inputs(block, 1):
            p, step = np.zeros(len(bit), np.float32), np.zeros(len(bit), int)
            for part in (slice(i, None, parts) for i in range(parts)):
                gate, inputs, n = gates[part], predicted[:, part], times[part]
                mixed, step[part] = self._mix(gate, inputs)
                p[part] = 1 / (1 + np.exp(-mixed))
                wrong, doubt = (bit[part] - p[part]) * n, p[part] * (1 - p[part]) * n
                sizes = np.bincount(gate, n, GATES) * 0.02 + 1
                for i, x in enumerate(inputs):
                    step_size = rate / (np.bincount(gate, x * x * doubt, GATES) + sizes)
                    self.weights[:2 * SHORT, i] += (step_size * np.bincount(gate, x * wrong, GATES))[:2 * SHORT]
            for row, share in enumerate((1 - bit, bit, 1 - p, p)):
                self.seen[row] += np.bincount(step, times * share, GATES * STEPS).reshape(GATES, STEPS)

    def log10(self, block: Block) -> np.ndarray:
        """The log10 probability of each word of the block."""
        zeros, ones, less, more = self.seen.reshape(4, -1) + 0.5
        total, change = 0, np.log(ones / zeros * less / more)
        for bit, gate, inputs in self._inputs(block, 0):
            mixed, step = self._mix(gate, inputs)
            wrong = np.where(bit == 1, -1, 1) * (mixed + change[step])
            total = total - np.logaddexp(0, wrong) / np.log(10)
        return np.add.reduceat(total, np.cumsum(block.sizes) - block.sizes)


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often the training rows of ``(text, train)`` have each word of any row.

    An empty word stands for the end of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def out() -> Iterator[pa.RecordBatch]:
            for train, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.binary()), pa.array([n * train for n in found.values()], pa.int64())], ["word", "n"])
                found.clear()

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist()):
                found = counts[train]
                found.update(text.as_buffer().to_pybytes().lower().split())
                found[b""] += 1
                if len(found) > 300_000:
                    yield from out()
        yield from out()

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sort_words(words: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """All words of ``(word, n)`` in byte order, in blocks of at most ``most``, one row each, with the blocks' edges."""
    schema = ("place long, words binary, counts binary, first binary, last binary, "
              "first_counts array<long>, last_counts array<long>, through long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, counts, size = TaskContext.get().partitionId() << 32, [], [], 0
        none = np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            row = b" ".join(held) + b" ", np.array(counts, np.int64).tobytes()
            row = (place, *row, *Block(*row, none, none).edges())
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (
                pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()))],
                names=["place", "words", "counts", "first", "last", "first_counts", "last_counts", "through"])

        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(word)
                counts.append(n)
                size += len(word)
                if len(held) == most or size > BLOCK_BYTES:
                    yield out()
                    place, held, counts, size = place + 1, [], [], 0
        if held:
            yield out()

    spelled = F.expr("concat(word, X'20')")
    return words.repartitionByRange(spelled).sortWithinPartitions(spelled).mapInArrow(run, schema)


def join_edges(blocks: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each block, the counts of words in other blocks that begin like its first and its last word.

    The driver gets two words and their counts for each block, some hundred bytes for 16,384 words.
    """
    rows = blocks.drop("words", "counts").orderBy("place").collect()
    none = np.zeros(0, np.int64)
    edges = {row.place: [none, none] for row in rows}

    def carry(rows: list, side: int, end: str, start: str) -> None:
        for row, following in zip(rows, rows[1:]):
            pair = np.array([bytes(row[end]), bytes(following[start])], f"S{BEGINNING}")
            size = int(shared_bits(pair)[0]) + 1
            # a word's own count is all that is left beyond the bits it shares with others
            counts = row[f"{end}_counts"]
            counts = np.array((counts + counts[-1:] * size)[:size])
            passed = edges[row.place][side][:min(size, row.through + 1)]
            counts[:len(passed)] += passed
            edges[following.place][side] = counts

    carry(rows, 0, "last", "first")
    carry(rows[::-1], 1, "first", "last")
    return {place: tuple(both) for place, both in edges.items()}


def fit_words(blocks: DataFrame) -> tuple[Mixer, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The mixed model of the words in ``blocks``, and the blocks' edges.

    In the hashed contexts every distinct training word counts once, as new words resemble rare
    ones. All words give the counts, and every partition learns the mixing online from its own
    blocks; the driver gets sums over partitions, whose size is fixed by the number of slots.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * SLOTS, np.int64)
        for rows in batches:
            for words, n in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                known = [w for w, n in zip(words[:-1].split(b" "), np.frombuffer(n, np.int64)) if n]
                if known:
                    places = [(slots + bit * np.uint32(SLOTS)).ravel() for bit, slots in bits(known)]
                    counts += np.bincount(np.concatenate(places), minlength=2 * SLOTS)
        counts = counts.reshape(2, -1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["slot", "zeros", "ones"])

    sums = blocks.select("words", "counts").mapInArrow(count, "slot long, zeros long, ones long").groupBy("slot").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toPandas()
    counts = np.zeros((2, SLOTS))
    counts[0, sums["slot"]], counts[1, sums["slot"]] = sums["zeros"], sums["ones"]
    model, edges = Mixer(*counts), join_edges(blocks)
    shared = blocks.sparkSession.sparkContext.broadcast((model, edges))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (mixer, edges), size = shared.value, 0
        mixer = copy(mixer)
        mixer.weights, mixer.seen = mixer.weights.copy(), mixer.seen.copy()
        for rows in batches:
            for place, words, n in zip(*(c.to_pylist() for c in rows.columns)):
                block = Block(words, n, *edges[place])
                mixer.learn(block)
                size += len(block.words)
        values = np.concatenate([mixer.weights.ravel() * size, mixer.seen.ravel(), [size]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    sums = blocks.select("place", "words", "counts").mapInArrow(learn, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value"))
    values = sums.toPandas().sort_values("place")["value"].to_numpy()
    if len(values) and values[-1]:
        cut = model.weights.size
        model.weights = (values[:cut].reshape(model.weights.shape) / values[-1]).astype(np.float32)
        model.seen = values[cut:-1].reshape(model.seen.shape)
    model.others = None
    return model, edges


def rises(first: np.ndarray, times: int) -> np.ndarray:
    """Row ``m - 1`` has the log10 of ``x (x + 1) ... (x + m - 1)`` for each log10 of x in ``first``."""
    later = np.log10(10 ** first + np.arange(1, times)[:, None])
    return np.cumsum(np.vstack([first, later]), axis=0)


def score(docs: DataFrame, held_out: Column, frequent: int = 100_000, prior: float = 1000.0) -> DataFrame:
    """The log10 probability of every row of ``docs`` (``doc_id, text``), learned from those not held out.

    A-Z are lower-cased. Tokens are the words between ASCII white space and one end per text. The
    mixed bit predictors give the probability of every token, known or new, bit by bit.
    As a text repeats its own words, these probabilities count as ``prior`` tokens seen before the
    text, and every token read adds one. The order of the tokens does not change their product.

    Returns ``doc_id, held_out, n_tokens, n_known`` (seen in training), ``train_tokens,
    base_score`` (add-one unigram), ``score, bits_per_byte``. The ``frequent`` commonest words
    are looked up in the tasks; all others are joined. A null text is empty, so has one token;
    repeated rows are scored each; without training rows every token is new.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "scoring")
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    count_words(rows.select("text", ~F.col("held_out"))).write.parquet(f"{folder}/words")
    words = spark.read.schema("word binary, n long").parquet(f"{folder}/words")
    total, distinct = (int(x or 0) for x in words.where("n > 0").agg(F.sum("n"), F.count("*")).first())
    sort_words(words).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    shared = spark.sparkContext.broadcast(fit_words(blocks))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, edges = shared.value
        for rows in batches:
            for place, words, n in zip(*(c.to_pylist() for c in rows.columns)):
                block = Block(words, n, *edges[place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.words, pa.binary()), pa.array(block.counts), pa.array(model.log10(block))], ["word", "n", "p"])

    blocks.select("place", "words", "counts").mapInArrow(rate, "word binary, n long, p double").write.parquet(f"{folder}/rated")
    rated = spark.read.schema("word binary, n long, p double").parquet(f"{folder}/rated")
    top = rated.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    table = spark.sparkContext.broadcast((
        {bytes(w): i for i, w in enumerate(top["word"])},
        np.array([top["n"] > 0, np.log10(top["n"] + 1.0), top["p"] + np.log10(prior)], float).reshape(3, -1)))
    schema = docs.select("doc_id").schema.add("held_out", "boolean").add("row", "long").add("word", "binary").add(
        "times", "long").add("tokens", "long").add("bytes", "long").add("known", "double").add("base", "double").add("score", "double")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = table.value
        rise, ln10 = rises(values[2], 8), np.log(10)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, take, out = batch.slice(at, 256), [], [[] for _ in range(8)]
                for k, text in enumerate(part.column(2)):
                    text = text.as_buffer().to_pybytes()
                    counts = Counter(text.lower().split())
                    counts[b""] = 1
                    found, times = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                    places = np.fromiter(map(index.get, found, repeat(-1)), np.int64, len(found))
                    rare, tokens = np.flatnonzero(places < 0), int(times.sum())
                    at, often = places[places >= 0], times[places >= 0]
                    seen, base = (values[:2, at] * often).sum(axis=1).tolist()
                    total = rise[np.minimum(often, len(rise)) - 1, at].sum()
                    for i in np.flatnonzero(often > len(rise)):
                        x = 10 ** values[2, at[i]]
                        total += (lgamma(x + often[i]) - lgamma(x + len(rise))) / ln10
                    total -= (lgamma(prior + tokens) - lgamma(prior)) / ln10
                    take += [k] * (1 + len(rare))
                    for column, first, rest in zip(
                            out, (row, None, 0, tokens, len(text), seen, base, float(total)),
                            (repeat(row, len(rare)), [found[i] for i in rare], times[rare].tolist(),
                             *(repeat(0, len(rare)) for _ in range(5)))):
                        column.append(first)
                        column.extend(rest)
                    row += 1
                own = part.select([0, 1]).take(pa.array(take, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(c, t) for c, t in zip(out, (
                        pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())))], names=schema.names)

    rows.mapInArrow(look_up, schema).write.parquet(f"{folder}/tokens")
    tokens = spark.read.schema(schema).parquet(f"{folder}/tokens")
    rare = tokens.where("word is not null").join(rated, "word").select(
        "doc_id", "held_out", "row", "tokens", "bytes", F.expr("if(n > 0, cast(times as double), 0D)").alias("known"),
        (F.col("times") * F.log10(F.col("n") + 1.0)).alias("base"),
        F.expr(f"p + log10({prior}D) + if(times = 1, 0D, aggregate(sequence(1L, greatest(times - 1, 1L)), 0D, "
               f"(s, j) -> s + log10({prior}D * pow(10, p) + j)))").alias("score"))
    sums = tokens.where("word is null").drop("word", "times").union(rare).groupBy("row", "doc_id", "held_out").agg(
        *[F.sum(c).alias(c) for c in ("tokens", "bytes", "known", "base", "score")])
    return sums.select(
        "doc_id", "held_out", F.col("tokens").alias("n_tokens"), F.round("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of ``documents``; a seventh of them, by CRC-32 of the id as text, is held out."""
    return score(read_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
