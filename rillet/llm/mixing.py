"""Mixing the sources of a corpus to tempered weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rillet.session import new_work_dir, read_table

#: A source's permutation is summed in this many slices before the one that holds the cut is ordered.
SLICE_BITS = 10
HALVINGS = 40


def word_count(text: str = "text") -> Column:
    """Words of the whole text plus one for its end, as a measure of its tokens."""
    return F.expr(f"cast(size(filter(split(coalesce({text}, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')) + 1 as long)")


def exponent(shares: str, spread: float, max_repeats: float) -> Column:
    """The power to raise token shares to, found by bisection from an array column of them.

    It is the largest in 0 to 1 whose weights reach ``spread`` times the highest possible
    entropy, unless some source would then repeat more than ``max_repeats`` times as often as
    another: then it is the smallest power that keeps to that limit.
    """
    total = f"aggregate({shares}, 0D, (s, p) -> s + pow(p, (x.low + x.high) / 2))"
    part = f"aggregate({shares}, 0D, (s, p) -> s + pow(p, (x.low + x.high) / 2) * (x.low + x.high) / 2 * ln(p))"
    entropy = f"ln({total}) - {part} / {total}"
    repeats = f"pow(array_max({shares}) / array_min({shares}), 1 - (x.low + x.high) / 2)"
    return F.expr(
        f"aggregate(sequence(1, {HALVINGS}), named_struct('low', 0D, 'high', 1D), (x, i) -> "
        f"if({repeats} > {max_repeats}D or {entropy} >= {spread}D * ln(size({shares})), "
        "named_struct('low', (x.low + x.high) / 2, 'high', x.high), "
        "named_struct('low', x.low, 'high', (x.low + x.high) / 2)), x -> x.high)")


def place(block: Column | str, key: str = "row_key") -> Column:
    """A row's place (63 bits) in the permutation of a block, from the row's hash ``key``."""
    return F.shiftrightunsigned(F.xxhash64(key, block), 1)


#: Columns that mixing makes; given ones of the same name are replaced.
ADDED = ("mix_source", "mix_key", "mix_whole", "mix_last", "mix_block", "mix_position", "mix_weight", "mix_repeats")


def source_plan(rows: DataFrame, spread: float = 0.9, max_repeats: float = 2.0) -> DataFrame:
    """One row per source: ``mix_source, tokens, weight, repeats, whole_blocks, last_place``.

    ``rows`` has ``mix_source, row_key, tokens``. Weights are normalised powers of the token
    shares. The budget is the smallest in which every source appears in full, so ``repeats`` is 1
    for the source that the mix holds back most. A source is written as ``whole_blocks``
    permutations of its documents and the part of one more up to ``last_place`` that fits its
    remaining budget; documents with equal places are taken together.
    """
    sums = rows.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens").alias("all_tokens"))
    power = sums.join(F.broadcast(total)).agg(F.collect_list(F.expr("tokens / all_tokens")).alias("shares")).select(
        exponent("shares", spread, max_repeats).alias("power"))
    raised = sums.join(F.broadcast(total)).join(F.broadcast(power)).select(
        "mix_source", "tokens", F.expr("tokens / all_tokens").alias("share"), F.expr("pow(tokens / all_tokens, power)").alias("raised"))
    norms = raised.agg(F.sum("raised").alias("sum_raised"), F.min(F.expr("raised / share")).alias("least"))
    plan = raised.join(F.broadcast(norms)).select(
        "mix_source", "tokens", F.expr("raised / sum_raised").alias("weight"),
        F.expr("round(raised / share / least, 9)").alias("repeats"))
    plan = plan.withColumn("whole_blocks", F.floor("repeats").cast("long")).withColumn(
        "left_over", F.expr("(repeats - whole_blocks) * tokens"))

    last = rows.join(plan.select("mix_source", "whole_blocks", "left_over"), "mix_source").where("left_over >= 1").select(
        "mix_source", "tokens", "left_over", place("whole_blocks").alias("place")).withColumn(
        "slice", F.shiftright("place", 63 - SLICE_BITS))
    order = Window.partitionBy("mix_source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = last.groupBy("mix_source", "slice", "left_over").agg(F.sum("tokens").alias("in_slice")).withColumn(
        "before", F.coalesce(F.sum("in_slice").over(order), F.lit(0))).where(
        "before <= left_over and before + in_slice > left_over").select("mix_source", "slice", "before")
    running = Window.partitionBy("mix_source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = last.join(slices, ["mix_source", "slice"]).withColumn("sum", F.col("before") + F.sum("tokens").over(running))
    cut = cut.groupBy("mix_source").agg(F.coalesce(
        F.max(F.when(F.col("sum") <= F.col("left_over"), F.col("place"))),
        F.min(F.shiftleft("slice", 63 - SLICE_BITS)) - 1).alias("last_place"))
    return plan.drop("left_over").join(cut, "mix_source", "left").na.fill(-1, ["last_place"])


def mix(docs: DataFrame, spread: float = 0.9, max_repeats: float = 2.0, tokens: Column | None = None) -> DataFrame:
    """``docs``, each row as often as its source's weight asks for, with where each copy belongs.

    Adds ``mix_block`` (which permutation of the source the copy is in), ``mix_position`` (0 to 1:
    reading in this order keeps the weights at every point), ``mix_weight`` and ``mix_repeats``.
    No document is left out. See :func:`source_plan` for the weights; ``tokens`` measures a row, by default
    its words. Sources are matched by text, a null source as an empty one; a null text measures 1.
    Only a row per source meets the documents, so texts are not shuffled.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixing")
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("mix_source")
    key = F.xxhash64("doc_id", "text").alias("row_key")
    docs.select(source, key, (word_count() if tokens is None else tokens).alias("tokens")).write.parquet(f"{folder}/rows")
    plan = source_plan(spark.read.parquet(f"{folder}/rows"), spread, max_repeats)
    plan.write.parquet(f"{folder}/plan")
    # read back from files, so that Spark knows the size and broadcasts only a small table
    plan = spark.read.parquet(f"{folder}/plan").selectExpr(
        "mix_source", "weight mix_weight", "repeats mix_repeats", "whole_blocks mix_whole", "last_place mix_last")
    copies = docs.drop(*ADDED).select("*", source, key.alias("mix_key")).join(plan, "mix_source").withColumn(
        "mix_block", F.explode(F.expr("sequence(0L, if(shiftrightunsigned(xxhash64(mix_key, mix_whole), 1) <= mix_last,"
                                      " mix_whole, mix_whole - 1))")))
    return copies.select(
        *docs.drop(*ADDED).columns, "mix_block",
        F.least(F.lit(1.0), (F.col("mix_block") + place("mix_block", "mix_key") / F.lit(2.0 ** 63)) / F.col("mix_repeats")).alias("mix_position"),
        "mix_weight", "mix_repeats")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which copies of ``documents`` a mix of its sources holds, and in which order."""
    return mix(read_table(spark, tables, "documents")).drop("text")
