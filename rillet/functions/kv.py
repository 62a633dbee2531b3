"""``k:v;k:v`` argument strings as used by job definitions and run logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kv_entries(col: Column) -> Column:
    """Parse into an array of ``struct(key, value)``, one per final key, in first-kept order.

    Segments split on ';' and empty ones are dropped; each splits at its first ':' (the
    value keeps later colons; no colon gives a NULL value). When a key repeats the last
    segment wins. Keys and values are not trimmed. NULL text gives an empty array.
    """
    segs = F.filter(F.split(F.coalesce(col, F.lit("")), ";"), lambda s: s != "")
    entries = F.transform(segs, lambda s: F.struct(
        F.when(F.instr(s, ":") > 0, F.substring_index(s, ":", 1)).otherwise(s).alias("key"),
        F.when(F.instr(s, ":") > 0, s.substr(F.instr(s, ":") + 1, F.lit(1 << 30))).alias("value")))
    # keep an entry only when no later entry carries the same key
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]))


def with_defaults(entries: Column, defaults: dict[str, str]) -> Column:
    """Append ``key: value`` for each default key that is absent; present keys are kept."""
    out = entries
    for k, v in defaults.items():
        extra = F.array(F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")))
        out = F.when(F.exists(out, lambda e: e["key"] == k), out).otherwise(F.concat(out, extra))
    return out


def kv_to_map(entries: Column) -> Column:
    return F.map_from_entries(entries)


def kv_format(entries: Column) -> Column:
    """Print entries back as ``k:v;k:v`` (a NULL value prints the key alone)."""
    return F.array_join(F.transform(entries, lambda e: F.when(
        e["value"].isNull(), e["key"]).otherwise(F.concat(e["key"], F.lit(":"), e["value"]))), ";")
