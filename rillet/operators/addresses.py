"""Finding one-line addresses in a register that may spell them otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def spellings(address: Column, city: Column, state: Column) -> Column:
    """Four ways to write an address, in the order in which they are looked up; null where one has none.

    Street and postal code; the address without its city and state; all before the postal code; and units as ``#``.
    """
    parts = F.split(address, ",")
    numbers = F.filter(F.split(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")), r"\s+"), lambda word: word.rlike("^[0-9]+$"))
    before_code = F.regexp_extract(address, r"(?s)^(.*) [0-9]{5}", 1)
    return F.array(
        F.concat(parts[0], F.lit(", "), F.array_join(numbers, " ")),
        F.replace(address, F.concat(city, F.lit(", "), state, F.lit(" ")), F.lit("")),
        F.when(address.rlike(" [0-9]{5}"), before_code),
        F.replace(address, F.lit("Unit "), F.lit("#")))


def locate(homes: DataFrame, register: DataFrame) -> DataFrame:
    """``(payload_id, method, lookup, property_id)`` for the addresses with a state of which a spelling is registered."""
    tried = homes.where("state is not null").select(
        "payload_id", F.posexplode(spellings(F.col("address"), F.col("city"), F.col("state"))).alias("method", "lookup"))
    known = register.groupBy(F.col("spelling").alias("lookup")).agg(F.min("property_id").alias("property_id"))
    hits = tried.join(known, "lookup").groupBy("payload_id").agg(F.min(F.struct("method", "lookup", "property_id")).alias("hit"))
    return hits.select("payload_id", "hit.*")
