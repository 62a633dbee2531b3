"""Token counts of the sections of a document, from one encoding of the whole."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.session import read_table, ship_package

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space too long for that pattern's matcher. All but its last character is one piece, or all of it at the end.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class SpanEncoder:
    """Encodes texts with a byte-level vocabulary and knows how many bytes each token covers."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        for token, rank in ids.items():
            self.sizes[rank] = len(token)

    def ends(self, text: str) -> np.ndarray:
        """The byte offset at which each token of the whole text ends."""
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids.append(self.encoding.encode_to_numpy(text[at:space.start()], disallowed_special=()))
            ids.append(np.array(self.encoding._encode_single_piece(text[space.start():end]), np.uint32))
            at = end
        ids.append(self.encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.cumsum(self.sizes[np.concatenate(ids)])


@lru_cache(maxsize=2)
def span_encoder(ranks: bytes) -> SpanEncoder:
    return SpanEncoder(ranks)


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """How many tokens belong to each section; both are given by their ascending end offsets.

    A token that crosses a boundary belongs to the section that has most of its bytes, the
    earliest of equals. So every token counts once, and the counts add up to the document's.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    counts = np.bincount(first[first == last], minlength=len(section_ends))
    for t in np.flatnonzero(first != last):
        edges = np.clip(np.concatenate([[starts[t]], section_ends[first[t]:last[t] + 1]]), None, token_ends[t])
        counts[first[t] + int(np.argmax(np.diff(edges)))] += 1
    return counts


def count_by_line(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, section, start, n_chars, n_tokens)`` for every line of every document.

    ``ranks`` is the content of a rank file. A line includes the line feed that ends it;
    ``start`` and ``n_chars`` are in code points. Each text is encoded once as a whole, so the
    counts of its lines add up to its own. An empty or null text has one empty line without
    tokens. Repeated rows are counted each.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [id_col, "section", "start", "n_chars", "n_tokens"]
    schema = docs.select(id_col).schema
    for name in names[1:]:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(shared.value)
        for batch in batches:
            per_doc, columns = [], [[], [], [], []]
            for value in batch.column(1):
                text = value.as_py() or ""
                lines = text.split("\n")
                chars = np.array([len(line) + 1 for line in lines], np.int64)
                chars[-1] -= 1
                sizes = chars if text.isascii() else np.array([len(line.encode()) + 1 for line in lines], np.int64)
                ends = np.cumsum(sizes)
                ends[-1] = len(text.encode())
                keep = len(lines) - (len(lines) > 1 and not lines[-1])
                counts = tokens_by_section(encoder.ends(text), ends[:keep]) if text else np.zeros(1, np.int64)
                per_doc.append(keep)
                for column, part in zip(columns, (np.arange(keep), np.cumsum(chars)[:keep] - chars[:keep], chars[:keep], counts)):
                    column.append(part)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(per_doc)), per_doc)))
            arrays = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns]
            yield pa.RecordBatch.from_arrays([ids, *arrays], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def count_documents(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of ``documents`` under a 50k byte-level vocabulary.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return count_by_line(read_table(spark, tables, "documents"), ranks)
