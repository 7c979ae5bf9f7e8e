"""Properties that the provider sends under two ids.

An id is made from an address, so a misspelt address makes a second one. Records that share a place and
one telling attribute are compared. Every attribute on which two records agree speaks for one property,
the more so the seldomer unrelated records agree on it; every one on which they differ speaks against it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions import parse_sale_ts
from parcelstar.session import checkpoint_root

AGREEMENT = 0.9  # how often two records of one property agree on an attribute that both have


def _letters(name: str) -> Column:
    return F.upper(F.regexp_replace(name, r"[^\p{L}]+", ""))


def _attributes() -> dict[str, Column]:
    """What is compared. Where a property lies is left out: its neighbours lie there too."""
    def entries(name: str) -> Column:
        return F.when(F.size(name) > 0, F.to_json(F.array_sort(F.map_entries(name))))

    return {
        "lot": F.nullif(F.regexp_replace("legalDescription", r"\D+", " "), F.lit(" ")), "unit": F.upper("addressLine2"),
        "area": F.col("squareFootage"), "built": F.col("yearBuilt"), "bedrooms": F.col("bedrooms"), "bathrooms": F.col("bathrooms"),
        "kind": F.col("propertyType"), "zoning": F.col("zoning"), "sold": parse_sale_ts("lastSaleDate"), "features": F.col("features"),
        "assessed": entries("taxAssessment"), "taxed": entries("propertyTaxes"),
    }


def _meeting_points() -> list[Column]:
    """Keys under which records are compared: a place with an attribute that few records there share. Several
    ones, since any may be misspelt or missing. Units of one building only meet themselves."""
    place = F.when((F.col("latitude") != 0) | (F.col("longitude") != 0), F.struct(F.round("latitude", 3).alias("lat"), F.round("longitude", 3).alias("lon")))
    town, street = F.concat(_letters("city"), F.lit("/"), F.upper("state")), _letters("addressLine1")
    attributes = _attributes()
    keys = [(place, attributes["area"]), (town, attributes["lot"]), (town, street, attributes["area"]), (town, street, attributes["built"])]
    return [F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]), F.xxhash64(F.lit(i), attributes["unit"], *parts))
            for i, parts in enumerate(keys)]


def _weights(records: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """Bits for and against one property, by attribute, from how often two records agree by chance."""
    values = records.select(F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"a.{n}").alias("value")) for n in names])))
    counts = values.where("value IS NOT NULL").groupBy("name", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sums = counts.groupBy("name").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).collect()  # a row for each attribute
    chance = {r.name: min(max((r.squares - r.n) / max(r.n * (r.n - 1), 1), 1 / r.n), AGREEMENT) for r in sums}
    return {n: (math.log2(AGREEMENT / u), min(math.log2((1 - AGREEMENT) / (1 - u)), 0.0)) for n, u in chance.items()}


def duplicate_pairs(properties: DataFrame) -> DataFrame:
    """``properties``, one row for each id in the feed's columns → ``id_a < id_b`` of those judged to be one.

    The evidence has to outweigh the odds that a record picked at random is the other one's. Attributes that
    either record lacks say nothing. Ids only name the result.
    """
    checkpoint_root(properties.sparkSession)
    attributes = _attributes()
    records = properties.select("id", F.struct(*[F.when(c.isNotNull(), F.xxhash64(c)).alias(n) for n, c in attributes.items()]).alias("a"),
                                F.array_compact(F.array(*_meeting_points())).alias("keys")).checkpoint()
    weights, needed = _weights(records, list(attributes)), math.log2(max(records.count(), 1))
    met = records.select(F.explode("keys").alias("key"), "id", "a")
    pairs = met.select("key", F.col("id").alias("id_a"), "a").join(met.select("key", F.col("id").alias("id_b"), F.col("a").alias("b")), "key")
    bits = [F.coalesce(F.when(F.col(f"a.{n}") == F.col(f"b.{n}"), agree).when(F.col(f"a.{n}") != F.col(f"b.{n}"), differ), F.lit(0.0))
            for n, (agree, differ) in weights.items()]
    return pairs.where((F.col("id_a") < F.col("id_b")) & (sum(bits, F.lit(0.0)) > needed)).select("id_a", "id_b").distinct()


def pair_quality(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """How many of the ``known`` pairs were found, and how many of those found are known."""
    both = pairs.select("id_a", "id_b", F.lit(1).alias("found")).join(known.select("id_a", "id_b", F.lit(1).alias("known")), ["id_a", "id_b"], "full")
    return both.agg(F.count("found").alias("found"), F.count("known").alias("known"), F.count(F.col("found") + F.col("known")).alias("right")).select(
        "*", F.try_divide("right", "known").alias("recall"), F.try_divide("right", "found").alias("precision"))
