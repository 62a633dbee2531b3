"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.llm.components import connected_components
from rillet.session import new_work_dir, read_table, ship_package

BITS = 64


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. A bit is set where more than
    half of the word shingles' XXH64 values (seed 42) have it. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, simhash)`` of every whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)
    schema = docs.select(F.col(id_col).alias("id")).schema.add("simhash", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "simhash"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(a, b)`` connecting the distinct fingerprints ``simhash`` that differ in few bits.

    Two fingerprints within ``max_distance`` (1 or 2) differ by at most one bit in one of
    ``max_distance // 2 + 1`` segments, so each is indexed under every segment with one bit left
    out, and equal keys make candidates. A bucket of two is verified by its bit distance. Members
    of larger buckets are indexed again under every value at most one bit away: fingerprints that
    share such a centre are within two bits of each other, and no centre has more than 65, so no
    bucket is ever paired off in full. Those edges lead to the centre's smallest member, which
    keeps every connection without listing every pair.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    width = BITS // (max_distance // 2 + 1)
    bits = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit")
    mask = -1 if width == BITS else (1 << width) - 1
    variants = prints.select("simhash", bits).selectExpr(
        "simhash", "cast(bit as tinyint) bit",
        f"shiftrightunsigned(simhash & ~shiftleft(1L, bit), bit div {width} * {width}) & {mask}L part")
    buckets = variants.groupBy("bit", "part").agg(
        F.count("*").alias("n"), F.min("simhash").alias("a"), F.max("simhash").alias("b")).where("n > 1")
    buckets = buckets.persist(StorageLevel.DISK_ONLY)
    pairs = buckets.where("n = 2").select("a", "b").where(f"bit_count(a ^ b) <= {max_distance}")
    crowded = variants.join(buckets.where("n > 2"), ["bit", "part"], "left_semi").select("simhash").distinct()
    centres = (crowded.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(BITS))).alias("bit"))
               .selectExpr("simhash", f"if(bit = {BITS}, simhash, simhash ^ shiftleft(1L, bit)) centre")
               .groupBy("centre").agg(F.collect_list("simhash").alias("near")).where("size(near) > 1")
               .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))
    return pairs.union(centres).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``(id, fingerprint, component_id)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Equal fingerprints are reduced to
    one before any comparison. Texts without words share fingerprint zero and link like any
    other; a null id never becomes a component's id unless it is alone. Repeated rows stay, all
    other columns are ignored, and an empty table gives no rows.
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle, id_col, text_col).write.parquet(folder)
    prints = docs.sparkSession.read.schema(
        docs.select(F.col(id_col).alias("id")).schema.add("simhash", "long")).parquet(folder)
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(distinct, max_distance))
    groups = distinct.join(roots, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(lowest, "root").select("simhash", "component_id"), "simhash").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def link_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, tables, "documents"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row with its smallest ``doc_id``.

    Different texts may share a ``doc_id``, so rows are told apart by a hash of their text as well.
    Rows with a null ``doc_id`` cannot be named as a group's row and are kept.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    rows = keyed.select(F.expr("if(doc_id is null, null, struct(doc_id, _key))").alias("row"), "text")
    kept = near_duplicates(rows, shingle, max_distance, "row").where("row = component_id").select("row.*").distinct()
    named = keyed.where("doc_id is not null").join(kept, ["doc_id", "_key"], "left_semi").dropDuplicates(["doc_id", "_key"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
