"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.llm.tokens import tokenizer_json, word_encoder
from rillet.session import read_table, ship_package

ID_BYTES = 4


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of every item, so that window totals are nearly equal.

    Karmarkar-Karp differencing: every item starts as a partial partition of its own. The two
    partitions with the largest imbalance are merged, the fullest windows of one with the
    emptiest of the other, until one is left. Walking the merges back gives every item's window.
    """
    spread = [np.concatenate([[s], np.zeros(windows - 1, np.int64)]) for s in sizes]
    heap = [(-int(s), i) for i, s in enumerate(sizes)] if windows > 1 else [(0, i) for i in range(len(sizes))]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = spread[a] + spread[b][::-1]
        order = np.argsort(-total, kind="stable")
        merges.append((a, b, order))
        spread[a] = spread[b] = None
        spread.append(total[order] - total.min())
        heapq.heappush(heap, (-int(spread[-1][0]), len(spread) - 1))
    place = {len(spread) - 1: np.arange(windows)}
    for new, (a, b, order) in zip(range(len(spread) - 1, len(sizes) - 1, -1), reversed(merges)):
        at = np.empty(windows, np.int64)
        at[order] = place.pop(new)
        place[a], place[b] = at, at[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows for all items with no total above ``capacity``; their number rises until that holds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window
        windows += 1


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, cut: int = 512,
         block: int = 128) -> DataFrame:
    """The pieces of all documents, laid into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the JSON of a tokenizer whose tokens do
    not cross white space. ``end_id`` follows every document. Full sequences are cut from a
    document's start; its rest is cut into equal pieces of at most ``cut`` tokens, which
    :func:`fill_windows` spreads over sequences, about ``block`` at a time.

    Returns ``doc_id, start, ids`` (unsigned 32-bit, little-endian), ``doc_tokens, sequence_id,
    offset``. Every task packs the rows it reads, so nothing is shuffled, a lost task is repeated
    alone, and at most one or two sequences per block have notable padding. A null text is
    empty and gives the end id alone; repeated rows are packed each; no rows give no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    id_type = docs.select("doc_id").schema
    schema = id_type.add("start", "long").add("ids", "binary").add("doc_tokens", "long").add(
        "sequence_id", "long").add("offset", "long")
    end = end_id.to_bytes(ID_BYTES, "little")

    def laid(pieces: list[tuple], first: int) -> tuple[list[tuple], int]:
        """Rows for the pieces, with sequences numbered from ``first``, and the next free number."""
        sizes = np.array([len(p[2]) // ID_BYTES for p in pieces], np.int64)
        window = fill_windows(sizes, capacity)
        used, rows = {}, []
        for k in np.argsort(window, kind="stable"):
            w = int(window[k])
            if w not in used:
                used[w], offset = first + len(used), 0
            rows.append((*pieces[k], used[w], offset))
            offset += int(sizes[k])
        return rows, first + len(used)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(shared.value), TaskContext.get().partitionId() << 36
        rows, rest, tokens, held = [], [], 0, 0
        kinds = None

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            kinds = [batch.column(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                total = len(ids) // ID_BYTES
                full = total // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, ids[start * ID_BYTES:(start + capacity) * ID_BYTES], total, number, 0))
                    number, held = number + 1, held + capacity
                parts = -(-(total - full) // cut)
                edges = [full + (total - full) * i // parts for i in range(parts + 1)] if parts else []
                rest += [(doc_id, a, ids[a * ID_BYTES:b * ID_BYTES], total) for a, b in zip(edges, edges[1:])]
                tokens += total - full
                if tokens >= block * capacity:
                    more, number = laid(rest, number)
                    rows, held, rest, tokens = rows + more, held + tokens, [], 0
                if held >= block * capacity:
                    yield out()
                    rows, held = [], 0
        if rest:
            rows += laid(rest, number)[0]
        if rows:
            yield out()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def pack_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """:func:`pack` with a 49k word vocabulary, one row per piece, with checksums in place of the ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    pieces = pack(docs, tokenizer_json(tokenizer_path, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", F.expr(f"cast(length(ids) div {ID_BYTES} as long)").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` packed into sequences of at most 2048 tokens."""
    return pack_corpus(read_table(spark, tables, "documents"))
