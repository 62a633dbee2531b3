"""Aligning the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm.tokens import byte_letters, tokenizer_json
from rillet.session import new_work_dir, read_table, ship_package

#: A text in parts that both tokenizers encode on their own: no token of either has a space after another character.
PARTS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
#: Where such a part holds more than one space.
LONGER = re.compile(r"\s ")
#: Bytes of text that share one list of linked pairs.
BLOCK = 4 << 20


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of two encodings lie before each byte offset at which tokens of both end."""
    a_at, b_at = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return np.array([a_at[end] for end in ends], np.int64), np.array([b_at[end] for end in ends], np.int64)


def _table(ids: dict[int, bytes], make: Callable[[int, bytes], object], dtype: type) -> np.ndarray:
    table = np.zeros(max(ids) + 1, dtype)
    for i, token in ids.items():
        table[i] = make(i, token)
    return table


class Vocabulary:
    """What the tokens of one vocabulary stand for, and their ids as text before each possible sign."""

    def __init__(self, tokens: dict[int, bytes], last: str):
        self.tokens = tokens
        self.sizes = _table(tokens, lambda i, token: len(token), np.int64)
        self.inner, self.last = (_table(tokens, lambda i, token: f"{i}{sign}", object) for sign in (",", last))

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class Aligner:
    """Encodes texts with a byte-level and a sentence-piece vocabulary and aligns the tokens.

    Most parts of a text are frequent words, so their alignments are kept, up to ``known`` of them.
    """

    def __init__(self, json: str, model: bytes, known: int = 500_000):
        self.tokenizer, self.pieces, self.known = Tokenizer.from_str(json), SentencePieceProcessor(model_proto=model), known
        self.tokenizer.encode_special_tokens = True
        self.letters = byte_letters()
        code = {letter: byte for byte, letter in self.letters.items()}
        self.a = Vocabulary({i: bytes(code.get(c, 0) for c in token)
                             for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}, "|")
        piece = lambda i: self.pieces.id_to_piece(i)
        self.b = Vocabulary({i: bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
                             for i in range(self.pieces.get_piece_size())}, ";")
        self.space = self.pieces.piece_to_id("▁")
        self.parts: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _encode_a(self, part: str) -> list[int]:
        if part.isalpha():  # one piece for the model
            return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, b" " + part.encode())))]
        return self.tokenizer.encode(" " + part, add_special_tokens=False).ids

    def _learn(self, parts: list[str]) -> None:
        """Align the encodings of all ``parts`` as if they were one text."""
        a, b = [*map(self._encode_a, parts)], [ids or [self.space] for ids in self.pieces.encode(parts, num_threads=1)]
        whole = b"".join(b" " + part.encode() for part in parts)
        if not (self.a.spells(chain.from_iterable(a), whole) and self.b.spells(chain.from_iterable(b), whole)):
            good = [self.a.spells(x, b" " + part.encode()) and self.b.spells(y, b" " + part.encode()) for x, y, part in zip(a, b, parts)]
            self.parts.update((part, None) for part, spelled in zip(parts, good) if not spelled)
            parts, a, b = ([*compress(column, good)] for column in (parts, a, b))
            if not parts:
                return
        n_a, n_b = [*map(len, a)], [*map(len, b)]
        a, b = np.array([*chain.from_iterable(a)]), np.array([*chain.from_iterable(b)])
        a_cuts, b_cuts = common_ends(np.cumsum(self.a.sizes[a]).tolist(), np.cumsum(self.b.sizes[b]).tolist())

        # each group's A ids stand before its B ids
        text = np.empty(len(a) + len(b), object)
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        text[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = self.a.inner[a]
        text[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = self.b.inner[b]
        text[a_cuts + b_cuts - b_sizes - 1] = self.a.last[a[a_cuts - 1]]
        text[a_cuts + b_cuts - 1] = self.b.last[b[b_cuts - 1]]
        text, links = text.tolist(), (a[a_cuts - 1] << 32 | b[b_cuts - 1]).tobytes()
        ends = np.cumsum(n_a) + np.cumsum(n_b)
        groups = (8 * np.searchsorted(a_cuts, np.cumsum(n_a), side="right")).tolist()
        start = group = 0
        for part, end, stop, x, y in zip(parts, ends.tolist(), groups, n_a, n_b):
            self.parts[part] = "".join(text[start:end]), links[group:stop], x, y
            start, group = end, stop

    def texts(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups and numbers of A tokens, B tokens and links of each text, and the links of all.

        A text that a vocabulary can't spell has none.
        """
        cut = [[] if not text else [part[1:] for part in PARTS.findall(" " + text)] if text[0] == " " or LONGER.search(text)
               else text.split(" ") for text in texts]
        needed = dict.fromkeys(chain.from_iterable(cut))
        if len(self.parts) + len(needed) > self.known:  # frequent parts come first in a corpus
            self.parts = dict(islice(self.parts.items(), self.known // 2))
        new = [part for part in needed if part not in self.parts]
        if new:
            self._learn(new)
        found = [self.parts[part] for part in needed]
        number = dict(zip(needed, range(len(needed))))
        if None in found:
            lost = {part for part, entry in zip(needed, found) if entry is None}
            cut = [[] if not lost.isdisjoint(parts) else parts for parts in cut]
            found = [entry or ("", b"", 0, 0) for entry in found]
        if not found:
            none = np.zeros(len(texts), np.int64)
            return [""] * len(texts), none, none, none, none[:0]
        spelled, links, n_a, n_b = zip(*found)
        groups = ["".join([spelled[k] for k in map(number.__getitem__, parts)])[:-1] for parts in cut]
        at = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
        ends = np.cumsum([*map(len, cut)])
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends], prepend=0)
        sizes = np.array([*map(len, links)]) // 8
        firsts, each = np.cumsum(sizes) - sizes, sizes[at]
        rows = np.arange(each.sum()) + np.repeat(firsts[at] - np.cumsum(each) + each, each)
        return groups, sums(np.array(n_a)), sums(np.array(n_b)), sums(sizes), np.frombuffer(b"".join(links), np.int64)[rows]


@lru_cache(maxsize=1)
def aligner(json: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, which keeps what it knows from task to task."""
    return Aligner(json, model)


def align_texts(docs: DataFrame, json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, groups, links, block, pairs)`` for every whole text.

    ``json`` is the content of a byte-level tokenizer file (A), ``model`` that of a sentence-piece
    file (B), which puts a space before each text; A gets the same space. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: ids up to each byte offset at which tokens of both end. The two tokens that end there
    are linked. ``links`` numbers the linked pairs in the list ``pairs`` of ``(a, b, n)``, which stands once
    in each ``block`` of documents.

    Texts that are null, empty or not spelled alike by both vocabularies have no tokens. Special
    tokens in a text are ordinary characters. Repeated rows are aligned each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((json, model))
    schema = docs.select(F.col(id_col).alias("id")).schema.simpleString()[7:-1].replace(":", " ", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*shared.value)
        for batch in batches:
            texts, start = batch.column(1).to_pylist(), 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (size == 0 or size + len(texts[end] or "") <= BLOCK):
                    size += len(texts[end] or "")
                    end += 1
                groups, a, b, n_links, links = known.texts(texts[start:end])
                pairs, codes, n = np.unique(links, return_inverse=True, return_counts=True)
                cuts = np.cumsum([0, *n_links]).tolist()
                codes = codes.astype("<u4")
                listed = pa.StructArray.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])
                offsets = pa.array([0] + [len(pairs)] * (end - start), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()),
                    pa.array([codes[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([uuid4().int >> 65] * (end - start), pa.int64()), pa.ListArray.from_arrays(offsets, listed)],
                    ["id", "n_a", "n_b", "groups", "links", "block", "pairs"])
                start = end

    return docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        run, f"{schema}, n_a long, n_b long, groups string, links binary, block long, pairs array<struct<a: long, b: long, n: long>>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its links.

    The count of a pair of ids is how often the corpus links it. ``count_sum`` adds it up over the
    links of a document, ``n_best`` counts the links whose pair is the most frequent of its B id.
    ``aligned`` must be stored, since blocks have new numbers whenever they are made. Each block gets only
    the counts of its own pairs, so no task holds those of the whole corpus.
    """
    listed = aligned.where("size(pairs) > 0").select("block", F.posexplode("pairs").alias("code", "pair")).select("block", "code", "pair.*")
    counts = listed.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "code", "count", "best")
    docs = aligned.drop("pairs")
    kept = [name for name in docs.columns if name not in ("links", "block")]
    schema = docs.select(kept).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")

    def weigh(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("code")
        count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
        codes = [np.frombuffer(link.as_buffer(), "<u4") for link in rows["links"]]
        out = rows.select(kept)
        for name, values in (("n_links", [len(c) for c in codes]), ("n_best", [int(best[c].sum()) for c in codes]),
                             ("count_sum", [int(count[c].sum()) for c in codes])):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    return docs.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(weigh, schema)


def align_documents(spark: SparkSession, tables: str, json_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in ``documents``.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = align_texts(read_table(spark, tables, "documents"), tokenizer_json(json_path, "byte_bpe_50k.json"), model)
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1)
    aligned = aligned.select("id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), "links", "block", "pairs",
                             F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    folder = new_work_dir(spark, "alignment")
    aligned.write.parquet(folder)
    stored = spark.read.schema(aligned.schema).parquet(folder)
    return weigh_links(stored).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
