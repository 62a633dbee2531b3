"""Stages keep columns that are named like their own results."""

import pytest
from pyspark.sql import functions as F

from rillet.llm import language, mixing, quality

CLASHING = ["score", "lang_pred", "weight", "repeats", "row_key", "tokens", "row", "whole_blocks", "last_place"]


@pytest.mark.parametrize("stage", [language.keep_identified, mixing.mix, lambda docs: quality.keep_good(docs, docs.select(
    "doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))], ids=["language", "mixing", "quality"])
def test_given_columns_stay(spark, stage):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{text} {i}", "en", f"s{i % 2}") for i in range(12)], "doc_id long, text string, lang string, source string")
    kept = stage(docs.withColumns({name: F.lit(7) for name in CLASHING}))
    rows = kept.select(*CLASHING).collect()
    assert rows and all(set(row) == {7} for row in rows)
