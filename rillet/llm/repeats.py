"""Removing passages that occur earlier in a corpus, found by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rillet.session import new_work_dir, read_table, ship_package

#: Window starts that are hashed at a time, which bounds a task's memory for texts of any length.
BLOCK = 1 << 19
#: Passages that are sorted together in one task, on average.
PER_TASK = 8_000


def _sorted(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of rows of non-negative integers, and where in it a new row begins.

    Rows that fit into 63 bits with their number are sorted as one integer each, which is far faster.
    """
    bits = [int(column.max()).bit_length() for column in columns]
    number = len(columns[0]).bit_length()
    if sum(bits) + number <= 63:
        packed = np.zeros(len(columns[0]), np.int64)
        for column, width in zip(columns, bits):
            packed = packed << width | column.astype(np.int64)
        packed = np.sort(packed << number | np.arange(len(packed)))
        order, rows = packed & (1 << number) - 1, [packed >> number]
    else:
        order = np.lexsort(columns[::-1])
        rows = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([row[1:] != row[:-1] for row in rows])
    return order, new


def _dense(*columns: np.ndarray) -> np.ndarray:
    """Ranks from 1, equal for equal rows."""
    order, new = _sorted(*columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def suffix_ranks(letters: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes of a string of positive integers by the difference cover of period three.

    Suffixes at places not divisible by three are the sample. Their triples are sorted and named,
    and the names form a string a third as deep whose suffixes are ranked the same way. The
    remaining suffixes are one letter and a sampled suffix, so they merge into that order. Suffixes
    that share their first ``depth`` letters stand together; they may have equal ranks.
    """
    n = len(letters)
    if depth <= 1 or n < 2:
        return _dense(letters)
    s = np.concatenate([letters, np.zeros(4, np.int64)])
    one, two, zero = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([one, two])
    names = _dense(_dense(s[sample], s[sample + 1]), s[sample + 2])
    ranks = names if names.max() == len(names) else suffix_ranks(names, -(-depth // 3))

    after = np.zeros(n + 4, np.int64)
    after[sample] = ranks
    both, rest = np.zeros(n + 4, np.int64), np.concatenate([zero, one])
    both[rest] = joint = _dense(s[rest], after[rest + 1])

    def floor(keys: np.ndarray, of: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the last sampled suffix up to each wanted one, and whether the two are equal."""
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        keys, of = np.sort(keys), np.sort(of)  # both have the order of the suffixes
        at = np.searchsorted(keys, wanted, side="right") - 1
        return np.where(at < 0, 0, of[at]), (at >= 0) & (keys[at] == wanted)

    zero = zero[_sorted(joint[:len(zero)])[0]]  # searches in ascending order are fast
    low1, same1 = floor(both[one], ranks[:len(one)], both[zero])
    low2, same2 = floor(s[two] << 32 | both[two + 1], ranks[len(one):], s[zero] << 32 | both[zero + 1])
    low = np.maximum(low1, low2)
    same = same1 & (low1 == low) | same2 & (low2 == low)
    place, tie = np.zeros((2, n + 1), np.int64)
    place[sample] = 2 * ranks
    place[zero], tie[zero] = 2 * low + ~same, np.where(same, 0, both[zero])
    return _dense(place[:n], tie[:n])


def earlier_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ascending ``starts`` begin a string of ``length`` bytes that an earlier one begins too.

    The text is read in letters of 16 to 24 bytes, ``depth`` of which cover exactly a string, and in
    one sequence for each remainder of the place. Any order of the letters will do, so each is a hash.
    """
    depth = -(-length // 16)
    step = length // depth
    width = length - (depth - 1) * step
    rows = -(-len(text) // step) + 2 * depth + 2
    padded = np.concatenate([text, np.zeros(rows * step + length + 8 - len(text), np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:len(words) + k]
    letters = np.zeros(rows * step, np.uint64)
    for k in (0, (width - 8) // 2, width - 8):
        letters = _mix(letters) + words[k:k + len(letters)]
    ranks = suffix_ranks(_dense(letters).reshape(rows, step).T.ravel(), depth)
    order = starts[_sorted(ranks[starts % step * rows + starts // step])[0]]
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        same &= words[order[1:] + k] == words[order[:-1] + k]
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    return np.isin(starts, order[order != earliest], assume_unique=True)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Marker:
    """Marks in every window of ``length`` bytes the part with the smallest hash.

    Equal windows have equal marks, so only windows with a common mark need to be compared.
    Neighbouring windows mostly share their mark and are kept as one passage.
    """

    def __init__(self, length: int):
        self.length, self.gram = length, max(1, length * 16 // 25)
        base = 0x9E3779B97F4A7C15
        self.powers = np.full(BLOCK + 2 * length, base, np.uint64)
        self.inverse = np.full(BLOCK + 2 * length, pow(base, -1, 1 << 64), np.uint64)
        self.powers[0] = self.inverse[0] = 1
        self.powers, self.inverse = np.cumprod(self.powers), np.cumprod(self.inverse)
        self.codes = _mix(np.arange(1, 257, dtype=np.uint64))

    def passages(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Mark, hash, start and number of windows of each passage; windows don't cross ``ends``."""
        count, width = len(text) - self.length + 1, self.length - self.gram + 1
        if count < 1:
            return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[text] * self.powers[:len(text)])])
        grams = _mix((sums[self.gram:] - sums[:-self.gram]) * self.inverse[:len(text) - self.gram + 1])
        low = grams & ~np.uint64((1 << 21) - 1) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:count], low[width - span:width - span + count])
        marks = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
        inside = np.ones(count + self.length, bool)
        for end in ends[:-1]:
            inside[max(0, end - self.length + 1):end] = False
        starts = np.flatnonzero(inside[:count])
        if not len(starts):
            return self.passages(text[:0], ends)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(marks[starts]) != 0)]))
        first, sizes = starts[new], np.diff(np.append(new, len(starts)))
        mark = marks[first]
        whole = (sums[first + sizes + self.length - 1] - sums[first]) * self.inverse[first]
        shape = (mark - first).astype(np.uint64) << np.uint64(32) | sizes.astype(np.uint64)
        return grams[mark], _mix(whole ^ _mix(shape)), first, sizes


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Texts gathered or cut into blocks: ``(text number, offset in it, end in the block)`` and the bytes."""
    parts, pieces, size = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK):
            piece = text[at:at + BLOCK + length - 1]
            if size + len(piece) > BLOCK + length:
                yield parts, b"".join(pieces)
                parts, pieces, size = [], [], 0
            size += len(piece)
            parts.append((k, at, size))
            pieces.append(piece)
    if parts:
        yield parts, b"".join(pieces)


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """``(key, hash, again, id, at, n)``: the passages of all texts, ``n`` windows from place ``at`` on.

    ``at`` also holds some bits of the text's hash, which keep different texts under one id apart.
    ``again`` marks passages that a smaller place of the same block has too; their key is
    arbitrary, so that frequent passages are dealt out evenly.
    """
    schema = "key long, hash long, again boolean, id {}, at long, n int".format(docs.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marker = Marker(length)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending"), ("variant", "ascending")], null_placement="at_start"))
            texts, variants = [t.as_buffer().to_pybytes() for t in batch["bytes"]], batch["variant"].to_numpy()
            for k in range(1, len(texts)):  # rows equal in id and text are one document
                if texts[k] == texts[k - 1] and batch["id"][k] == batch["id"][k - 1]:
                    texts[k - 1] = b""
            for parts, block in _blocks(texts, length):
                of, offsets, ends = map(np.array, zip(*parts))
                keys, hashes, starts, sizes = marker.passages(np.frombuffer(block, np.uint8), ends)
                part = np.searchsorted(ends, starts, side="right")
                at = starts - np.concatenate([[0], ends[:-1]])[part] + offsets[part]
                again = np.ones(len(keys), bool)
                again[np.unique(keys ^ _mix(hashes), return_index=True)[1]] = False
                keys = np.where(again, _mix(hashes + starts.astype(np.uint64)), keys)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(again),
                    batch["id"].take(pa.array(of[part])), pa.array(at | variants[of[part]] << 40), pa.array(sizes, pa.int32())],
                    ["key", "hash", "again", "id", "at", "n"])

    return docs.mapInArrow(run, schema)


def _per_text(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with the list of its marks, ordered by place."""
    lists = marks.groupBy("id", F.shiftright("at", 40).alias("variant")).agg(
        F.sort_array(F.collect_set(F.struct(F.expr(f"at & {(1 << 40) - 1}").alias("at"), "n", "key", "mask"))).alias("marks"))
    there = docs["id"].eqNullSafe(lists["id"]) & (docs["variant"] == lists["variant"])
    return docs.join(lists, there, "left").select(docs["id"], docs["variant"], docs["bytes"], "marks")


def _partly_repeated(open_texts: DataFrame, length: int, tasks: int) -> DataFrame:
    """Which windows of the passages ``marks`` occur earlier, as a bit mask for each passage with any."""
    id_type = open_texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, of = batch["marks"].flatten(), pc.list_parent_indices(batch["marks"])
            at, n, texts = marks.field("at").to_numpy(), marks.field("n").to_numpy(), batch["bytes"]
            pieces, last = [], None
            for row, start, end in zip(of.to_pylist(), at.tolist(), (at + n + length - 1).tolist()):
                if row != last:
                    last, text = row, memoryview(texts[row].as_buffer())
                pieces.append(text[start:end].tobytes())
            places = pa.array(at | batch["variant"].take(of).to_numpy() << 40)
            yield pa.RecordBatch.from_arrays(
                [marks.field("key"), batch["id"].take(of), places, marks.field("n"), pa.array(pieces, pa.binary())],
                ["key", "id", "at", "n", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        sizes = table["n"].to_numpy().astype(np.int64)
        text = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        begins = np.concatenate([[0], np.cumsum(sizes + length - 1)[:-1]])
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = earlier_windows(text, begins[row] + place, length)
        masks = np.zeros(len(sizes), np.int64)
        np.bitwise_or.at(masks, row[found], np.int64(1) << place[found])
        yield from table.select(["id", "at", "n"]).append_column("mask", pa.array(masks)).filter(pa.array(masks != 0)).to_batches()

    pieces = open_texts.where("marks is not null").mapInArrow(cut, f"key long, id {id_type}, at long, n int, bytes binary")
    return pieces.repartition(tasks, "key").sortWithinPartitions("id", "at").mapInArrow(
        compare, f"id {id_type}, at long, n int, mask long")


def drop_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the bytes of strings that occur earlier in the corpus.

    A byte goes if a string of ``length`` bytes (16 to 110) covers it that also starts at a smaller place:
    in a document with a smaller id, or before it in the same one; the two may overlap. Matches
    stay within documents and are judged on the texts as given. Returns ``(id, n_bytes, removed, kept)``:
    the removed runs as ``(start, length)`` and the remaining bytes, which may cut a character.

    A null text counts as empty. Texts that share an id are told apart by their hash. Rows equal in
    id and text count as one document and are returned each. An empty table gives no rows; other columns are ignored.

    Passages are first dealt out by a mark that equal strings share. Passages equal as a whole are
    reduced to their first one. Those that share a mark but differ somewhere are suffix-sorted and
    compared with their neighbours in that order.
    """
    if not 16 <= length <= 110:
        raise ValueError("length must be 16 to 110 bytes")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("bytes"))
    texts = texts.withColumn("variant", F.xxhash64("bytes").bitwiseAND((1 << 20) - 1))

    folder = new_work_dir(spark, "repeats")
    place, same = F.struct("id", "at"), Window.partitionBy("key", "hash")
    sharing = Window.partitionBy("key")
    ranked = (_passages(texts, length).repartition("key")
              .withColumn("first", F.min(place).over(same) == place)
              .withColumn("alone", F.min("hash").over(sharing) == F.max("hash").over(sharing)))
    ranked = ranked.where("again or not first or not alone").selectExpr(
        "id", "at", "n", "if(again or not first, null, key) key", "cast(null as long) mask")
    ranked.write.parquet(folder)
    marks = spark.read.schema(ranked.schema).parquet(folder)

    dealt = texts.repartition("id", "variant")
    unsure = marks.where("key is not null")
    tasks = max(1, unsure.count() // PER_TASK)
    partly = _partly_repeated(_per_text(dealt, unsure), length, tasks)
    found = marks.where("key is null").union(partly.selectExpr("id", "at", "n", "cast(null as long) key", "mask"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, marks in zip(batch["bytes"], batch["marks"]):
                text, runs = text.as_buffer().to_pybytes(), []
                for mark in marks.as_py() or []:
                    mask = (1 << mark["n"]) - 1 if mark["mask"] is None else mark["mask"]
                    start = mark["at"]
                    while mask:
                        zeros = (mask & -mask).bit_length() - 1
                        mask >>= zeros
                        ones = (~mask & mask + 1).bit_length() - 1
                        mask >>= ones
                        start += zeros + ones
                        if runs and start - ones <= runs[-1][1]:
                            runs[-1][1] = start + length - 1
                        else:
                            runs.append([start - ones, start + length - 1])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                removed.append([{"start": a, "length": b - a} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pc.binary_length(batch["bytes"]).cast(pa.int64()), pa.array(removed, runs_type), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return _per_text(dealt, found).mapInArrow(remove, schema).withColumnRenamed("id", id_col)


def deduplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each of ``documents`` without strings of 100 bytes that occur earlier."""
    return drop_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
