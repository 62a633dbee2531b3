"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, StringType

from rillet.session import new_work_dir, read_table, ship_package


def address(height: int, level: int, index: np.ndarray) -> np.ndarray:
    """Where a tree of ``height`` levels keeps the nodes ``index`` of a level (0: the root).

    The tree is cut at half its height. The upper part comes first, then each lower subtree in
    turn, and every part is laid out the same way. So the nodes of a path lie close together
    whatever size a page or a cache line has.
    """
    if height == 1:
        return np.zeros_like(index)
    upper = height // 2
    if level < upper:
        return address(upper, level, index)
    lower, down = height - upper, level - upper
    return (1 << upper) - 1 + (index >> down) * ((1 << lower) - 1) + address(lower, down, index & (1 << down) - 1)


def build_block(leaves: list[str], levels: int) -> bytes:
    """The digests of a subtree over up to ``2 ** levels`` leaves, each at its address."""
    nodes = np.zeros(((2 << levels) - 1, 32), np.uint8)
    for level in range(levels, -1, -1):
        raw = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        nodes[address(levels + 1, level, np.arange(len(leaves)))] = raw
        leaves = [sha256("".join(leaves[i:i + 2]).encode()).hexdigest() for i in range(0, len(leaves), 2)]
    return nodes.tobytes()


def siblings(block: bytes, levels: int, count: int) -> list[list[str]]:
    """For each of the ``count`` leaves of a block, its siblings from the leaf up to the block's root.

    ``<`` or ``>`` before a digest tells on which side it stands; a node without sibling has an empty text.
    """
    nodes, at = np.frombuffer(block, np.uint8).reshape(-1, 32), np.arange(count)
    paths: list[list[str]] = [[] for _ in range(count)]
    for level in range(levels, 0, -1):
        beside, there = at ^ 1, -(-count // (1 << levels - level))
        digests = nodes[address(levels + 1, level, np.minimum(beside, there - 1))].tobytes().hex()
        for k, (path, own, other) in enumerate(zip(paths, at.tolist(), beside.tolist())):
            path.append("" if other >= there else (">" if own < other else "<") + digests[64 * k:64 * k + 64])
        at = at >> 1
    return paths


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _grow(leaves: DataFrame, levels: int, folder: str) -> list[DataFrame]:
    """Blocks ``(tree, block, size, count, nodes, top)`` of every step, from ``(tree, place, size, digest)``.

    The tops of a step's blocks are the leaves of the next, until every tree has one block.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        nodes = build_block(rows["digest"].to_pylist(), min(levels, (size - 1).bit_length()))
        return pa.table({"tree": rows["tree"][:1], "block": pa.array([rows["place"][0].as_py() >> levels]), "size": pa.array([size]),
                         "count": pa.array([rows.num_rows]), "nodes": pa.array([nodes], pa.binary()), "top": [nodes[:32].hex()]})

    steps: list[DataFrame] = []
    while True:
        blocks = leaves.groupBy("tree", F.shiftright("place", levels)).applyInArrow(
            build, "tree string, block long, size long, count long, nodes binary, top string")
        steps.append(_store(blocks, f"{folder}/{len(steps)}"))
        if (steps[-1].agg(F.max("block")).first()[0] or 0) == 0:
            return steps
        leaves = steps[-1].selectExpr("tree", "block place", f"shiftright(size - 1, {levels}) + 1 size", "top digest")


def _paths(steps: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``(tree, block, above)`` for the first step's blocks: the siblings on the way from each top to the root."""
    def extend(rows: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        paths = siblings(row["nodes"], min(levels, (row["size"] - 1).bit_length()), row["count"])
        return pa.table({"tree": pa.array([row["tree"]] * len(paths)), "block": pa.array([(row["block"] << levels) + k for k in range(len(paths))]),
                         "above": pa.array([path + row["above"] for path in paths], pa.list_(pa.string()))})

    for blocks in reversed(steps[1:]):
        above = blocks.join(above, ["tree", "block"]).groupBy("tree", "block").applyInArrow(
            extend, "tree string, block long, above array<string>")
    return above


def _placed(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, by ``id`` and then digest, and the tree's ``size``."""
    order = ["tree", "id", "digest"]
    rows = _store(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), folder)
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # a row for each sorted partition
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"), "first")
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.expr("row - first + coalesce(before, 0)")).drop("row", "part", "first", "before")


def prove(leaves: DataFrame, levels: int = 10) -> DataFrame:
    """Proofs that each leaf belongs to the dataset's root: the given columns, ``subroot``, ``root`` and ``proof``.

    ``leaves`` has ``tree`` (a text), ``id``, ``digest`` (hex SHA-256) and any further columns but the three
    returned. In each tree the leaves stand by id, nulls first and repeated ids by digest. Every two neighbours
    are hashed into one node, an odd last one alone, until one is left: the subroot. The subroots, ordered by
    tree, give the root likewise. ``proof`` lists the siblings from the leaf up to the root. No leaves give no rows.

    Trees are built and stored in blocks of ``2 ** levels`` leaves, whose tops are the leaves of the next
    step, so a tree of any size is spread over many tasks.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "manifest")
    given = leaves.columns
    leaves = _placed(leaves.select("tree", "id", "digest", F.struct("*").alias("given")), f"{folder}/leaves")
    steps = _grow(leaves.select("tree", "place", "size", "digest"), levels, f"{folder}/trees")
    tops = steps[-1].selectExpr("'' tree", "tree id", "top digest")
    tops = _placed(tops, f"{folder}/tops")
    forest = _grow(tops.select("tree", "place", "size", "digest"), levels, f"{folder}/forest")

    root = forest[-1].selectExpr("tree", "block", "cast(array() as array<string>) above")
    whole = _paths([None, *forest], root, levels).select(F.col("block").alias("place"), "above")
    above = tops.join(whole, "place").selectExpr("id tree", "0L block", "above")
    tree_roots = tops.selectExpr("id tree", "digest subroot").crossJoin(forest[-1].selectExpr("top root"))  # one row on the right
    blocks = steps[0].join(_paths(steps, above, levels), ["tree", "block"]).join(tree_roots, "tree")
    schema = leaves.select("given").schema.add("subroot", "string").add("root", "string").add("proof", ArrayType(StringType()))

    def finish(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("place"), block.to_pylist()[0]
        paths = siblings(block["nodes"], min(levels, (block["size"] - 1).bit_length()), block["count"])
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([block[name]] * rows.num_rows))
        return rows.append_column("proof", pa.array([path + block["above"] for path in paths], pa.list_(pa.string()))).select(schema.names)

    return leaves.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block").cogroup(
        blocks.groupBy("tree", "block")).applyInArrow(finish, schema).select(
        *(F.col("given")[name].alias(name) for name in given), "subroot", "root", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, beside: F.sha2(
        F.when(beside.startswith("<"), F.concat(F.substr(beside, F.lit(2)), node)).otherwise(F.concat(node, F.substr(beside, F.lit(2)))), 256))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def verify_documents(spark: SparkSession, tables: str, levels: int = 10) -> DataFrame:
    """The manifest of ``documents``, one tree for each language, and a trial of its proofs.

    In about every seventh document (by the checksum of its id) one is added to ``n_chars`` before
    its proof is tried, which the proof must reveal.
    """
    docs = read_table(spark, tables, "documents")
    digest = lambda n_chars: row_digest(docs["doc_id"], docs["source"], docs["lang"], n_chars, docs["text"])
    altered = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"),
                         digest(docs["n_chars"]).alias("digest"), F.when(altered, digest(docs["n_chars"] + 1)).alias("altered"))
    stored = _store(leaves, new_work_dir(spark, "manifest-rows"))  # texts are hashed once
    proven = prove(stored, levels).withColumn("folded_root", fold(F.coalesce("altered", "digest"), F.col("proof")))
    return proven.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform("proof", lambda beside: F.substr(beside, F.lit(2))), ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
