"""Source-against-target reconciliation: keyed cell diffs, row sets, keys, counts, schemas.

Keyed comparisons first reduce each side to one row per key (count plus any row), with
map-side partial aggregation, and then join the two reductions on the key. Both the
aggregation and the join hash-partition on the key, so the join reuses that exchange,
and a key repeated a billion times costs one partial-aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ONLY_SOURCE = "_only_in_source"
ONLY_TARGET = "_only_in_target"
DUPLICATE = "_duplicate_key"


def shared_columns(left: DataFrame, right: DataFrame, key: str | None = None,
                   exclude: list[str] | None = None) -> list[str]:
    """Columns named in both, in the left side's order, minus the key and exclusions."""
    rnames = set(right.columns)
    skip = set(exclude or []) | ({key} if key else set())
    return [c for c in left.columns if c in rnames and c not in skip]


def cast_like(left: DataFrame, right: DataFrame, cols: list[str]) -> list:
    """Right-side columns cast to the left side's types; failed casts give NULL."""
    out = []
    for c in cols:
        lt, rt = left.schema[c].dataType, right.schema[c].dataType
        e = F.col(f"`{c}`")
        out.append((e if lt == rt else e.try_cast(lt)).alias(c))
    return out


def align_by_key(left: DataFrame, right: DataFrame, key: str, cols: list[str], keep_null_keys: bool = False) -> DataFrame:
    """One row per key present on either side: ``key, ln, rn, l, r``.

    ``ln``/``rn`` count the key's rows on each side (0 when absent); ``l``/``r`` hold one
    row of the compared columns (right cast to left types). NULL keys are dropped, or with
    ``keep_null_keys`` kept as one unmatched row per side (so totals need no extra scan).
    """
    def reduce(df: DataFrame, exprs: list, n: str, s: str) -> DataFrame:
        d = df if keep_null_keys else df.where(F.col(key).isNotNull())
        return (d.select(F.col(key), F.struct(*exprs).alias(s))
                .groupBy(key).agg(F.count(F.lit(1)).alias(n), F.any_value(s).alias(s)))

    lr = reduce(left, [F.col(f"`{c}`") for c in cols], "ln", "l")
    rr = reduce(right.select(F.col(key).try_cast(left.schema[key].dataType).alias(key),
                             *cast_like(left, right, cols)),
                [F.col(f"`{c}`") for c in cols], "rn", "r")
    return (lr.join(rr, key, "full_outer")
            .select(key, F.coalesce("ln", F.lit(0)).alias("ln"), F.coalesce("rn", F.lit(0)).alias("rn"), "l", "r"))


def _differences(cols: list[str]):
    """Array of (column_name, source_value, target_value) for the differing cells of l vs r."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col("l")[c].cast("string").alias("source_value"),
                               F.col("r")[c].cast("string").alias("target_value"),
                               (~F.col("l")[c].eqNullSafe(F.col("r")[c])).alias("_differs"))
                      for c in cols])
    return F.filter(cells, lambda x: x["_differs"])


def cell_diff(left: DataFrame, right: DataFrame, key: str, exclude: list[str] | None = None) -> DataFrame:
    """One row per differing cell of keys seen once on each side, plus marker rows.

    Keys only on the left give ``_only_in_source``, only on the right ``_only_in_target``,
    and keys repeated on either side ``_duplicate_key`` (without cell rows). Two NULLs are
    equal; values are reported as strings.
    """
    cols = shared_columns(left, right, key, exclude)
    a = align_by_key(left, right, key, cols)
    marker = (F.when((F.col("ln") > 1) | (F.col("rn") > 1), F.lit(DUPLICATE))
              .when(F.col("rn") == 0, F.lit(ONLY_SOURCE))
              .when(F.col("ln") == 0, F.lit(ONLY_TARGET)))
    null_s = F.lit(None).cast("string")
    rows = F.when(marker.isNotNull(), F.array(F.struct(marker.alias("column_name"), null_s.alias("source_value"),
                                                       null_s.alias("target_value"))))
    rows = rows.otherwise(F.transform(_differences(cols), lambda x: F.struct(
        x["column_name"].alias("column_name"), x["source_value"].alias("source_value"),
        x["target_value"].alias("target_value"))))
    return a.select(F.col(key), F.inline(rows))


def audit_counts(spark: SparkSession, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row: source and target row counts, duplicated, missing, extra, differing and matched keys.

    One scan of each side and one aggregate over the aligned keys give every figure; NULL
    keys count toward the row totals only. Only the audit row reaches the driver.
    """
    cols = shared_columns(left, right, key)
    a = align_by_key(left, right, key, cols, keep_null_keys=True)
    has_key = F.col(key).isNotNull()
    once = has_key & (F.col("ln") == 1) & (F.col("rn") == 1)
    differs = F.size(_differences(cols)) > 0
    keyed = a.agg(
        F.sum("ln").alias("source_rows"), F.sum("rn").alias("target_rows"),
        F.count_if(has_key & (F.col("rn") > 1)).alias("duplicate_ids"),
        F.count_if(has_key & (F.col("ln") > 0) & (F.col("rn") == 0)).alias("missing_ids"),
        F.count_if(has_key & (F.col("rn") > 0) & (F.col("ln") == 0)).alias("extra_ids"),
        F.count_if(once & differs).alias("differing_ids"),
        F.count_if(once & ~differs).alias("matched_ids")).first()
    row = (keyed["source_rows"] or 0, keyed["target_rows"] or 0, keyed["duplicate_ids"], keyed["missing_ids"],
           keyed["extra_ids"], keyed["differing_ids"], keyed["matched_ids"])
    return spark.createDataFrame([row], "source_rows bigint, target_rows bigint, duplicate_ids bigint, "
                                        "missing_ids bigint, extra_ids bigint, differing_ids bigint, matched_ids bigint")


def row_set_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows over the shared columns found on one side only, tagged source or target.

    One aggregation over the union of both sides (NULLs group together), so each
    distinct row is shuffled once and duplicates collapse map-side.
    """
    cols = shared_columns(left, right)
    l = left.select(*[F.col(f"`{c}`") for c in cols], F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    r = right.select(*cast_like(left, right, cols), F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    g = l.unionByName(r).groupBy(*cols).agg(F.max("_s").alias("_s"), F.max("_t").alias("_t"))
    return g.where(F.col("_s") != F.col("_t")).select(
        F.when(F.col("_s") == 1, "source").otherwise("target").alias("side"), *cols)


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table, key values occurring in more than one row (NULL keys form one group)."""
    out = None
    for name, (df, key) in tables.items():
        d = (df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1).select(F.lit(name).alias("table_name"), "key_value", "copies"))
        out = d if out is None else out.unionByName(d)
    return out


def schema_rows(df: DataFrame, skip_prefix: str = "_sdc_") -> list[tuple[str, str, int]]:
    """(name, Spark SQL type name, 1-based position among kept columns)."""
    kept = [f for f in df.schema.fields if not f.name.startswith(skip_prefix)]
    return [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(kept)]


def schema_diff(spark: SparkSession, left: DataFrame, right: DataFrame, skip_prefix: str = "_sdc_") -> DataFrame:
    """Column-by-column comparison of two schemas (schemas only; no rows are read)."""
    ls = {n: (t, p) for n, t, p in schema_rows(left, skip_prefix)}
    rs = {n: (t, p) for n, t, p in schema_rows(right, skip_prefix)}
    names = list(ls) + [n for n in rs if n not in ls]
    rows = []
    for n in names:
        lt, lp = ls.get(n, (None, None))
        rt, rp = rs.get(n, (None, None))
        status = ("target_only" if lt is None else "source_only" if rt is None
                  else "same" if lt == rt else "type_changed")
        rows.append((n, lt, rt, lp, rp, status))
    schema = ("column_name string, source_type string, target_type string, "
              "source_position int, target_position int, status string")
    return spark.createDataFrame(rows, schema)


def bare_name(col) -> F.Column:
    """Table name without a schema prefix (text up to the last dot), lower-cased."""
    return F.lower(F.regexp_extract(col, r"([^.]*)$", 1))


def count_reconciliation(counts: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Per capture and bare table name: both counts, their difference and a status."""
    exclude = exclude or ["_sdc_rejected"]
    c = (counts.select("capture_id", "system", bare_name(F.col("table_name")).alias("table_name"), "row_count")
         .where(~F.col("table_name").isin(exclude))
         .groupBy("capture_id", "table_name")
         .agg(F.max(F.when(F.col("system") == "source", 1)).alias("_s"),
              F.max(F.when(F.col("system") == "target", 1)).alias("_t"),
              F.max(F.when(F.col("system") == "source", F.col("row_count"))).alias("source_count"),
              F.max(F.when(F.col("system") == "target", F.col("row_count"))).alias("target_count")))
    status = (F.when(F.col("_t").isNull(), "source_only").when(F.col("_s").isNull(), "target_only")
              .when(F.col("source_count").isNull() | F.col("target_count").isNull(), "unknown")
              .when(F.col("source_count") == F.col("target_count"), "match").otherwise("mismatch"))
    return c.where(F.col("_s").isNotNull() | F.col("_t").isNotNull()).select(
        "capture_id", "table_name", "source_count", "target_count",
        (F.col("source_count") - F.col("target_count")).alias("difference"), status.alias("status"))


def missing_tables(counts: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Per capture, bare table names listed by exactly one system."""
    r = count_reconciliation(counts, exclude)
    return r.where(F.col("status").isin("source_only", "target_only")).select(
        "capture_id", "table_name",
        F.when(F.col("status") == "source_only", "target").otherwise("source").alias("missing_from"))


def range_gaps(ranges: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive ``(table_name, start, end)`` ranges of each table."""
    from pyspark.sql import Window
    w = Window.partitionBy("table_name").orderBy("start", "end")
    r = (ranges.distinct()
         .withColumn("prev_start", F.lag("start").over(w))
         .withColumn("prev_end", F.lag("end").over(w))
         .where(F.col("prev_end").isNotNull() & (F.col("start") != F.col("prev_end") + 1)))
    return r.select("table_name", "prev_start", "prev_end", F.col("start").alias("next_start"),
                    F.col("end").alias("next_end"),
                    F.when(F.col("start") > F.col("prev_end") + 1, "gap").otherwise("overlap").alias("kind"))


def threshold_checks(spark: SparkSession, df: DataFrame, rules: list[tuple[str, F.Column, str, int]]) -> DataFrame:
    """Evaluate ``(rule_name, measure, operator, threshold)`` rules in one aggregate pass.

    Operators: greater (observed > threshold), less (observed < threshold), equal.
    """
    ops = {"greater": lambda o, t: o > t, "less": lambda o, t: o < t, "equal": lambda o, t: o == t}
    measures = df.agg(*[m.cast("bigint").alias(f"_m{i}") for i, (_, m, _, _) in enumerate(rules)])
    parts = [F.struct(F.lit(name).alias("rule_name"), F.col(f"_m{i}").alias("observed"),
                      F.lit(op).alias("operator"), F.lit(th).cast("bigint").alias("threshold"),
                      ops[op](F.col(f"_m{i}"), F.lit(th)).alias("passed"))
             for i, (name, _, op, th) in enumerate(rules)]
    return measures.select(F.inline(F.array(*parts)))


def validation_suite(df: DataFrame, rules: list[tuple[str, F.Column, float]], suite_min: float = 1.0) -> DataFrame:
    """Share of rows satisfying each rule (NULL counts as unsatisfied), and the suite verdict."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_r{i}") for i, (_, p, _) in enumerate(rules)])
    parts = []
    for i, (name, _, min_share) in enumerate(rules):
        share = F.try_divide(F.col(f"_r{i}").cast("double"), F.col("_n").cast("double"))
        parts.append(F.struct(F.lit(name).alias("rule_name"), F.col(f"_r{i}").alias("satisfied"),
                              F.col("_n").alias("evaluated"), share.alias("share"),
                              F.lit(float(min_share)).alias("min_share"),
                              F.coalesce(share >= F.lit(min_share), F.lit(False)).alias("passed")))
    rule_rows = agg.select(F.inline(F.array(*parts)))
    n_rules = len(rules)
    suite = rule_rows.agg(F.count_if("passed").alias("satisfied")).select(
        F.lit("_suite").alias("rule_name"), F.col("satisfied").cast("bigint").alias("satisfied"),
        F.lit(n_rules).cast("bigint").alias("evaluated"),
        (F.col("satisfied") / F.lit(float(n_rules))).alias("share"), F.lit(float(suite_min)).alias("min_share"),
        ((F.col("satisfied") / F.lit(float(n_rules))) >= F.lit(suite_min)).alias("passed"))
    return rule_rows.unionByName(suite)


def change_summary(df: DataFrame, change_columns: list[str], since: F.Column) -> DataFrame:
    """``scope, column_name, row_count, min_value, max_value`` of each change column, in one pass.

    Scope ``all`` is every row, ``delta`` the rows for which ``since`` is true.
    """
    scopes = {"all": F.lit(True), "delta": F.coalesce(since, F.lit(False))}
    rows = [F.struct(F.lit(name).alias("scope"), F.lit(c).alias("column_name"), F.count_if(rows).alias("row_count"),
                     F.min(F.when(rows, F.col(c))).alias("min_value"), F.max(F.when(rows, F.col(c))).alias("max_value"))
            for name, rows in scopes.items() for c in change_columns]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
