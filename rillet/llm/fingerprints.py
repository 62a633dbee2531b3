"""Document fingerprints by winnowing, for finding shared passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PLACE_BITS = 31
#: Texts with fewer characters, or with more for each word, are fingerprinted by character.
SHORT_TEXT = 200
LONG_WORDS = 12


def winnow(docs: DataFrame, text_col: str = "text", into: str = "fingerprint", gram: int = 5, window: int = 8) -> DataFrame:
    """``docs`` with the array ``into`` of ``(hash, at)``: the fingerprint of each whole text.

    Words stand between ASCII white space. Every run of ``gram`` words has a 32-bit hash. Of every ``window`` neighbouring runs the smallest hash is chosen, the
    rightmost of equals, with the number of its first word. So any passage of
    ``gram + window - 1`` words that two texts share gives them a hash in common.

    Short texts, and texts in scripts without spaces, have too few words for that. There the
    characters other than white space take the place of the words, in runs, windows and numbers.
    A text read by word and one read by character have no hashes in common.

    A text with fewer words than a run is one run, a shorter text than a window is one window,
    and a null or wordless text has an empty fingerprint. A column named ``into`` is replaced.
    """
    rest = [c for c in docs.columns if c != into]
    low = (1 << PLACE_BITS) - 1
    run = ", ".join(f"get(_words, i + {j})" for j in range(gram))
    words = docs.select(*rest, F.expr(
        f"filter(split(coalesce(`{text_col}`, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')").alias("_words"))
    words = words.withColumn("_letters", F.array_join("_words", "")).select(*rest, F.expr(
        f"if(length(_letters) < {SHORT_TEXT} or length(_letters) > {LONG_WORDS} * size(_words),"
        " filter(split(_letters, ''), c -> c <> ''), _words)").alias("_words"))
    # hash and place in one number, so that the least is the rightmost of the smallest hashes
    runs = words.select(*rest, F.expr(
        f"if(size(_words) = 0, cast(array() as array<bigint>), transform(sequence(0, greatest(size(_words) - {gram}, 0)),"
        f" i -> shiftleft(xxhash64({run}) & {0xFFFFFFFF}L, {PLACE_BITS}) | ({low}L - i)))").alias("_runs"))
    # least of 2, 4, 8... neighbours, each from two of the last; beyond the end there is nothing
    least, span = runs.withColumn("_least", F.col("_runs")), 1
    while span < window:
        step = min(span, window - span)
        least = least.select(*rest, "_runs", F.expr(f"transform(_least, (x, i) -> least(x, get(_least, i + {step})))").alias("_least"))
        span += step
    chosen = least.select(*rest, F.expr(f"array_distinct(slice(_least, 1, greatest(size(_runs) - {window - 1}, 1)))").alias("_chosen"))
    return chosen.select(*rest, F.expr(
        f"transform(_chosen, x -> named_struct('hash', shiftrightunsigned(x, {PLACE_BITS}), 'at', cast({low}L - (x & {low}L) as int)))").alias(into))


def as_text(fingerprint: Column) -> Column:
    """The chosen hashes in text order, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x["hash"]), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Distinct hashes that two fingerprints share over those of the larger; 1 for two empty ones."""
    x, y = (F.array_distinct(F.transform(f, lambda x: x["hash"])) for f in (a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y), F.lit(1)))


def compare_edits(rows: DataFrame) -> DataFrame:
    """How alike a text is to its edited version and to another document.

    ``rows`` has ``doc_id, text, fingerprint, edited, next_fingerprint``. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    both = winnow(rows, "edited", "edited_fingerprint")
    own, edited, other = F.col("fingerprint"), F.col("edited_fingerprint"), F.col("next_fingerprint")
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, other).alias("near_next"))
