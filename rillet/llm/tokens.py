"""Reading public tokenizers and encoding texts in Spark tasks."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer


def tokenizer_json(path: str | None, name: str) -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder ``TOKENIZER_DIR``.

    The driver reads it and sends it along with the tasks (a few MB, fixed by the vocabulary).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


class Memory:
    """Codes the pieces of texts and remembers them, since most pieces of a text are frequent.

    ``code`` turns pieces (UTF-8) into as many byte strings. It must hold that closing
    punctuation after a letter or digit is coded on its own, so that pieces that differ only
    there share work. The memory is bounded: beyond ``known`` pieces the longer half is forgotten
    (frequent ones are short).
    """

    CLOSING = b".,!?;:#$%&*|"

    def __init__(self, code: Callable[[list[bytes]], Iterable[bytes]], known: int = 600_000):
        self.code, self.known = code, known
        self.pieces: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {b"": b""}

    def _learn(self, new: set[bytes]) -> None:
        for known in (self.pieces, self.stems):
            if len(known) > self.known:
                for piece in sorted(known, key=len)[self.known // 2:]:
                    del known[piece]
        cuts = []
        for piece in new:
            stem = piece.rstrip(self.CLOSING)
            # a dotted capital I ends in a combining dot once it is lower-cased
            if not stem or len(stem) < len(piece) and not stem[-4:].decode(errors="ignore")[-1:].lower()[-1:].isalnum():
                stem = piece
            cuts.append((piece, stem, piece[len(stem):]))
        parts = list({part for _, *both in cuts for part in both if part not in self.stems})
        self.stems.update(zip(parts, self.code(parts)))
        self.pieces.update((piece, self.stems[stem] + self.stems[tail]) for piece, stem, tail in cuts)

    def join(self, pieces: list[bytes]) -> bytes:
        """The codes of all pieces, in order."""
        coded = list(map(self.pieces.get, pieces))
        if None in coded:
            self._learn({piece for piece, code in zip(pieces, coded) if code is None})
            coded = [self.pieces[piece] if code is None else code for piece, code in zip(pieces, coded)]
        return b"".join(coded)


class WordEncoder:
    """Encodes whole texts with a lower-casing byte-level BPE whose tokens never cross white space.

    For such a tokenizer the ids of a text are those of its white-space separated words, in
    order. A word of letters goes straight to the BPE model.
    """

    def __init__(self, json: str):
        self.tokenizer, self.spelling = Tokenizer.from_str(json), byte_letters()
        self.model, self.memory = self.tokenizer.model, Memory(lambda words: map(self._ids, words))

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and "\u03a3" not in text:  # a sigma's lower case depends on its place
            lower = unicodedata.normalize("NFC", text).lower()
            if lower.isalpha():
                spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.spelling)
                return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as unsigned 32-bit numbers in this machine's byte order."""
        if text.isascii() and b"<|" not in text:
            text = text.lower()
        return self.memory.join(text.split())


@lru_cache(maxsize=2)
def word_encoder(json: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps what it knows from task to task."""
    return WordEncoder(json)
