"""The Merkle manifest, against trees built level by level in plain Python."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from rillet.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf its siblings in order."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            if i ^ 1 < len(nodes):
                proofs[k].append(nodes[i ^ 1])
            at[k] = i // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: h(*map(field, (i, source, lang, n, text)))
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    built = {lang: plain_tree([leaf(*r) for r in of]) for lang, of in trees.items()}
    root, above = plain_tree([built[lang][0] for lang in langs])
    out = {}
    for lang, upper in zip(langs, above):
        for r, proof in zip(trees[lang], built[lang][1]):
            intact = crc32(str(r[0]).encode()) % 7 != 0 or r[4] is None
            out[r[0]] = (leaf(*r), built[lang][0], root, h(*proof, *upper), intact)
    return out


@pytest.mark.parametrize("height", range(1, 8))
def test_addresses_are_a_permutation(height):
    found = np.concatenate([manifest.address(height, level, np.arange(1 << level)) for level in range(height)])
    assert sorted(found) == list(range((1 << height) - 1)) and found[0] == 0


def test_layout_keeps_subtrees_together():
    # of four levels, the upper two come first, then each of the four subtrees below
    assert manifest.address(4, 2, np.arange(4)).tolist() == [3, 6, 9, 12]
    assert manifest.address(4, 3, np.arange(8)).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_plain_tree(spark, tmp_path, levels):
    rows = [(i, None if i % 11 == 0 else f"té {i}", [None, "en", "de", "fr", "Ünknown"][min(i % 9, 4)], None if i % 5 == 0 else "s",
             None if i % 4 == 0 else i) for i in range(1, 140)] + [(500, "", "lone", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.verify_documents(spark, str(tmp_path), levels).collect()}
    want = plain_manifest(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in got.items()} == want
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_and_null_ids_extra_columns_and_empty_tables(spark):
    rows = [("t", None, h("a"), 1), ("t", 3, h("b"), 2), ("t", 3, h("b"), 3), ("t", 3, h("c"), 4)]
    leaves = spark.createDataFrame(rows, "tree string, id int, digest string, size int")
    got = manifest.prove(leaves).withColumn("back", manifest.fold("digest", manifest.F.col("proof"))).collect()
    assert sorted(r["size"] for r in got) == [1, 2, 3, 4] and all(r.back == r.root for r in got)
    assert manifest.prove(leaves.limit(0)).collect() == []
