"""String expressions over text columns: pattern keeps, number splits, counts, cuts, escapes.

All are built-in Column expressions, so they run inside whole-stage code generation.
``(?U)`` makes ``\\d`` and ``\\w`` follow Unicode classes, as Python's ``re`` does on text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character patterns a text can be reduced to.
KEEP_PATTERNS = {
    "digits": r"(?U)\d+",
    "digits_signs": r"(?U)\d+|[+*/-]",
    "word_chars": r"(?U)\w+",
}


def regex_keep(col: Column, pattern_name: str) -> Column:
    """Concatenate, in order, every match of a named pattern; '' when none, NULL for NULL."""
    pattern = KEEP_PATTERNS[pattern_name]
    return F.array_join(F.regexp_extract_all(col, F.lit(pattern), 0), "")


def first_int(col: Column) -> Column:
    """The first maximal run of digits 0-9 as a bigint; NULL when there is none."""
    run = F.regexp_extract(col, r"[0-9]+", 0)
    return F.when(run != "", run.try_cast("bigint"))


def after_first_int(col: Column) -> Column:
    """The text after the first run of digits ('' when it ends the text); NULL when no digit."""
    has_digit = col.rlike(r"[0-9]")
    return F.when(has_digit, F.regexp_extract(col, r"(?s)^[^0-9]*[0-9]+(.*)$", 1))


def digit_runs(col: Column) -> Column:
    """The text cut into maximal all-digit and all-non-digit runs, in order."""
    return F.regexp_extract_all(col, F.lit(r"[0-9]+|[^0-9]+"), 0)


def count_literal(col: Column, literal: str) -> Column:
    """Non-overlapping occurrences of a literal text (NULL for NULL)."""
    return F.regexp_count(col, F.lit(_quote(literal))).cast("int")


def count_open_tags(col: Column) -> Column:
    """Occurrences of '<' immediately followed by an ASCII letter."""
    return F.regexp_count(col, F.lit(r"<[A-Za-z]")).cast("int")


def text_between(col: Column, start: str, end: str, fallback: bool = False) -> Column:
    """Text after the first ``start`` up to the last ``end`` beginning after it (markers excluded).

    NULL when either marker is missing, unless ``fallback`` returns the input instead.
    """
    pattern = f"(?s){_quote(start)}(.*){_quote(end)}"
    found = col.rlike(pattern)
    cut = F.regexp_extract(col, pattern, 1)
    return F.when(found, cut).otherwise(col if fallback else F.lit(None).cast("string"))


def regex_escape(col: Column) -> Column:
    r"""Put a backslash before each of \ . ^ $ * + ? ( ) [ ] { } |."""
    return F.regexp_replace(col, r"([\\.^$*+?()\[\]{}|])", r"\\$1")


def amp_escape(col: Column) -> Column:
    return F.replace(col, F.lit("&"), F.lit("&amp;"))


def dash_whitespace(col: Column) -> Column:
    """Each maximal run of whitespace becomes one '-'."""
    return F.regexp_replace(col, r"(?U)\s+", "-")


def url_spaces(col: Column) -> Column:
    return F.replace(col, F.lit(" "), F.lit("%20"))


def normalize_tokens(col: Column) -> Column:
    """One left-to-right pass: ``none`` and ``[]`` become ``NONE`` and ``/`` is deleted.

    The replacements cannot create one another's patterns, so three ordered
    replacements equal the single pass.
    """
    out = F.replace(col, F.lit("none"), F.lit("NONE"))
    out = F.replace(out, F.lit("[]"), F.lit("NONE"))
    return F.replace(out, F.lit("/"), F.lit(""))


def _quote(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "".join("\\" + ch if ch in r"\.^$*+?()[]{}|" else ch for ch in literal)
