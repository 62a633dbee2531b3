"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rillet.session import new_work_dir, read_table

SPACE = r"[\\x20\\x09-\\x0D]"
#: Rule name to its measure, 0 (harmless) to 1; a document is rejected above the cutoff.
RULES = {
    "symbols": "n_symbols / (word_chars + 1)",
    "repeats": "n_repeat_words / n_words",
    "lines": "n_dup_lines / n_lines",
}
#: Cutoffs are tried on a fixed grid of this many steps between 0 and 1.
STEPS = 100


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; null counts as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one) and ``n_repeat_words`` (words inside a
    three-word window that occurs twice or more in the text). Columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in docs.columns if c not in names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*rest, text.alias("_text")).select(
        *rest, "_text",
        F.expr(f"filter(split(_text, '{SPACE}+'), w -> w <> '')").alias("_words"),
        F.expr(f"filter(split(_text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("_lines"))
    windows = split.select(
        *rest,
        F.expr("cast(size(_words) as long)").alias("n_words"),
        F.expr("cast(length(array_join(_words, '')) as long)").alias("word_chars"),
        F.expr("cast(length(regexp_replace(_text, '[^#*$%&|<>]+', '')) as long)").alias("n_symbols"),
        F.expr("cast(size(_lines) as long)").alias("n_lines"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("n_dup_lines"),
        F.expr("sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> struct("
               "xxhash64(w, get(_words, i + 1), get(_words, i + 2)) as h, i as at)))").alias("_sorted"))
    repeats = windows.select(
        *rest, *names[:-1],
        F.expr("sort_array(transform(filter(_sorted, (x, i) -> coalesce(x.h = get(_sorted, i - 1).h, false)"
               " or coalesce(x.h = get(_sorted, i + 1).h, false)), x -> x.at))").alias("_at"))
    return repeats.select(
        *rest, *names[:-1],
        F.expr("aggregate(transform(_at, (p, i) -> least(3, coalesce(get(_at, i + 1) - p, 3))), 0L, (s, x) -> s + x)")
        .alias("n_repeat_words"))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws at ``rate``; 1 where ``k`` is not below the mean.

    Terms are summed as logarithms, so that large ``n`` do not underflow.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log(F.lit(1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    total = F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: F.exp(s["total"]))
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(total)


def certified_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str = "stratum", max_loss: float = 0.02,
                      error: float = 0.05, id_col: str = "doc_id") -> DataFrame:
    """Per stratum, one cutoff column for each rule; null where none can be guaranteed.

    A third of the labelled documents (by a hash of the id) tunes the choice, the rest is the
    holdout that certifies it. Going from the loosest cutoff to stricter ones, a cutoff is
    certified while the exact binomial test on the good holdout documents shows that it rejects
    less than its share of ``max_loss``; the first failure ends the sequence. The allowed
    ``error`` is divided by the number of rules and strata (Bonferroni), so with probability
    ``1 - error`` no stratum loses more than ``max_loss`` of its good documents to all rules
    together. Among certified cutoffs the one that best separates bad from good tuning documents
    is taken, the loosest on ties, and none where no bad document lies above any.
    """
    known = labels.where("quality is not null").groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("quality"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(f"coalesce({e}, 0)").alias("value"))
                                for name, e in RULES.items()]))
    counts = (measures.where("not base_failed").join(known, F.col(id_col) == F.col("_id"))
              .select(F.col(stratum).alias("stratum"), "quality", (F.xxhash64("_id") % 3 == 0).alias("tune"), rules.alias("r"))
              .groupBy("stratum", "r.rule", F.ceil(F.least("r.value", F.lit(1.0)) * STEPS).alias("bin"))
              .agg(*[F.count(F.when(c, 1)).alias(n) for n, c in (
                  ("good", F.expr("quality = 1 and not tune")), ("tune_good", F.expr("quality = 1 and tune")),
                  ("tune_bad", F.expr("quality = 0 and tune")))]))
    grid = counts.select("stratum", "rule").distinct().select(
        "stratum", "rule", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STEPS).cast("long"))).alias("bin"))
    each = Window.partitionBy("stratum", "rule")
    above = each.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    sums = ["good", "tune_good", "tune_bad"]
    filled = grid.join(counts, ["stratum", "rule", "bin"], "left").na.fill(0, sums)
    tried = filled.select("stratum", "rule", "bin", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_out") for c in sums],
                          *[F.sum(c).over(each).alias(f"{c}_all") for c in sums])
    strata = grid.select("stratum").distinct().agg(F.count("*").alias("n_strata"))
    tested = tried.join(F.broadcast(strata)).withColumn(
        "fails", binomial_tail(F.col("good_all"), F.col("good_out"), max_loss / len(RULES))
        > F.lit(error) / (len(RULES) * F.col("n_strata")))
    passed = tested.withColumn("failed", F.max("fails").over(each.orderBy(F.desc("bin"))))
    gain = F.expr("tune_bad_out / greatest(tune_bad_all, 1) - tune_good_out / greatest(tune_good_all, 1)")
    best = passed.where("not failed").withColumn("gain", gain).where("gain > 0").groupBy("stratum", "rule").agg(
        (F.max_by("bin", F.struct("gain", "bin")) / STEPS).alias("cutoff"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in RULES])


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    Returns ``doc_id``, the counts of :func:`text_measures`, ``base_failed`` (under 50 words, or
    more than half of them in repeated windows), ``kept``, and ``row_key``, a hash of id and text.
    A document is kept unless it failed the base rules or exceeds a certified cutoff of its
    stratum; strata with too few labels have no cutoffs. Null texts count as empty. Repeated rows
    get one verdict each, and a null stratum is
    a stratum of its own. An empty ``labels`` leaves the base rules alone.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality")
    measured = text_measures(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text",
                                         F.xxhash64("doc_id", "text").alias("row_key"))).drop("text")
    measured = measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    measured.write.parquet(f"{folder}/measures")
    measured = spark.read.schema(measured.schema).parquet(f"{folder}/measures")
    cutoffs = certified_cutoffs(measured, labels, "stratum", max_loss, error)
    cutoffs.coalesce(1).write.parquet(f"{folder}/cutoffs")
    # read back from files, so that Spark knows the size and broadcasts only a small table
    cutoffs = spark.read.schema(cutoffs.schema).parquet(f"{folder}/cutoffs")
    over = " or ".join(f"coalesce({e} > max_{name}, false)" for name, e in RULES.items())
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr(f"not base_failed and not ({over})").alias("kept"), "n_lines", "row_key")


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on ``documents``, with cutoffs learned from ``labels`` for each language."""
    return judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels")).drop("row_key")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps."""
    kept = judge(docs, labels).where("kept").select("row_key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).join(kept, "row_key", "left_semi")
    return rows.select(*(F.col("row")[name].alias(name) for name in docs.columns))
