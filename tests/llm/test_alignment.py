"""Token alignment, against whole-text encodings grouped by a plain walk over byte offsets."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm import alignment
from rillet.llm.tokens import byte_letters

TEXTS = ["The lighthouse keeper's lamp burned low, and  nobody came.", "Über den Wolken… 12,345.67 €", " leading and trailing ", "a\n\n  b \t c\n",
         "<|endoftext|> and <s> are plain here", "naïve café 数据处理 🙂🙂", "underscored ▁ sign", "x", " ", "\n", "", None, "tab\tand\x1cseparator \x85 next",
         "The lamp burned low", "word " * 300, "ab" * 3000, " " * 5000 + "end", "don't we'll I'd  no break", "\u0000 null �"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(files, texts):
    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    code = {letter: byte for byte, letter in byte_letters().items()}
    out = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(code[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append((0, 0, []))
            continue
        groups, i, j, left, right = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if left <= right and i < len(a):
                groups[-1][0].append(a[i]); left += len(a_bytes[i]); i += 1
            else:
                groups[-1][1].append(b[j]); right += len(b_bytes[j]); j += 1
            if left == right:
                groups.append(([], []))
        out.append((len(a), len(b), groups[:-1]))
    return out


def test_equals_whole_encodings(spark, files, tmp_path):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, block int").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, alignment.align_documents(spark, str(tmp_path), *files).collect()))
    aligned = plain(files, [row[1] for row in rows])
    counts = Counter((a[-1], b[-1]) for _, _, groups in aligned for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for (doc_id, *_), (n_a, n_b, groups) in zip(rows, aligned):
        pairs = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc_id, n_a, n_b, len(groups), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                     sha256(text.encode()).hexdigest() if groups else ""))
    assert got == sorted(want)
    assert sum(row[1] == 0 for row in want) == 3  # null, empty and the sign that stands for a space


def test_known_parts_are_forgotten_when_too_many(files):
    aligner = alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read(), known=10)
    first = aligner.texts(TEXTS)[0]
    assert aligner.texts(TEXTS)[0] == first


def test_empty_table(spark, files, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.align_documents(spark, str(tmp_path), *files).collect() == []
