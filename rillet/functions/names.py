"""Finding known names in texts: one pass over each text, whatever the number of names."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession, functions as F

from rillet.session import ship_package


def is_word(character: str) -> bool:
    """Whether a character belongs to a word: letters, marks, digits and joining punctuation."""
    return unicodedata.category(character) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nl", "Mn", "Mc", "Me", "Nd", "Pc")


@lru_cache(maxsize=4)
def _automaton(names: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for name in names:
        automaton.add_word(name, name)
    automaton.make_automaton()
    return automaton


def names_in(text: str, automaton: ahocorasick.Automaton) -> list[str]:
    """The distinct names in the text that are no part of a longer word, by first occurrence and then by name."""
    first: dict[str, int] = {}
    for last, name in automaton.iter(text):
        start, end = last - len(name) + 1, last + 1
        inside = start > 0 and is_word(text[start - 1]) and is_word(name[0])
        if not inside and not (end < len(text) and is_word(text[end]) and is_word(name[-1])):
            first.setdefault(name, start)
    return sorted(first, key=lambda name: (first[name], name))


def find_names(spark: SparkSession, text: Column, names: list[str]) -> Column:
    """The distinct ``names`` that a text column mentions, case-sensitive; none for a null text.

    The list is sent to every executor once. Larger registers than the driver can hold need a join.
    """
    ship_package(spark)
    known = spark.sparkContext.broadcast(tuple(sorted({name for name in names if name})))

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        if not known.value:
            return texts.map(lambda text: [])
        automaton = _automaton(known.value)
        return texts.map(lambda text: names_in(text, automaton) if text else [])

    return find(text)
