"""Trips counted once and trips with repaired areas.

Exports overlap and re-send trips, so the same trip stands in them several times, at times with other
amounts.  They also leave out area numbers or pad them, though the census tract beside them often tells the
area.  Both steps give typed trips with the same columns, so a batch build can use them as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.operators.joins import bounded_broadcast
from faregauge.operators.monthly import with_area_names

SIDES = ("pickup", "dropoff")
# So many hashes of repeated ids (8 bytes each) are sent to every task; with more, trips are shuffled to them.
REPEATED_IDS = 4_000_000


def repeated_ids(trips: DataFrame) -> DataFrame:
    """``id_hash`` of every trip_id that stands in several rows.

    Two ids may share a hash; then their trips are compared in full, which changes nothing.
    """
    rows = trips.groupBy(F.xxhash64("trip_id").alias("id_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return rows.where("_rows > 1").select("id_hash")


def split_repeated(trips: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trips whose id stands in one row, all others), so that only the others need to be compared."""
    repeated = bounded_broadcast(repeated, REPEATED_IDS)
    same = F.xxhash64("trip_id") == F.col("id_hash")
    return trips.join(repeated, same, "left_anti"), trips.join(repeated, same, "left_semi")


def trip_versions(trips: DataFrame) -> DataFrame:
    """The different rows among ``trips`` (two NULLs are equal) and how often each occurs, as ``copies``.

    Rows shuffle by all of their columns, so an id that very many rows carry doesn't gather in one task.
    """
    return trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def counted_once(versions: DataFrame) -> DataFrame:
    """One row per trip_id from its versions, with ``copies`` and ``versions``.

    Where versions differ, the one with the greatest trip_total stays, ties going to the greatest value in
    the other columns in their order; NULL is smallest.  That choice doesn't depend on the order of rows.
    """
    columns = [c for c in versions.columns if c not in ("trip_id", "copies")]
    order = ["trip_total", *[c for c in columns if c != "trip_total"]]
    once = versions.groupBy("trip_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                                           F.max(F.struct(*order)).alias("_best"))
    return once.select("trip_id", *[F.col(f"_best.{c}").alias(c) for c in columns], "copies", "versions")


def with_single_trips(once: DataFrame, single: DataFrame) -> DataFrame:
    """Adds trips whose id stands in one row to the result of ``counted_once``."""
    one = F.lit(1).cast("long")
    return once.unionByName(single.withColumns({"copies": one, "versions": one}))


def differing_versions(versions: DataFrame) -> DataFrame:
    """All versions of the trips that were sent with different values, for review."""
    several = versions.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("trip_id")
    return versions.join(several, "trip_id", "left_semi")


def area_number(text: Column) -> Column:
    """The number that an area text means: no white space around it, no leading zeros; NULL when blank."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    plain = F.ltrim(trimmed, F.lit("0"))
    return F.when(trimmed != "", F.when(plain == "", "0").otherwise(plain))


def tract_areas(*trips: DataFrame) -> DataFrame:
    """(tract, tract_area) for every census tract beside which all area texts mean the same area."""
    sides = F.explode(F.array(*[F.struct(F.col(f"{s}_census_tract").alias("tract"), area_number(F.col(f"{s}_community_area")).alias("area"))
                                for s in SIDES])).alias("s")
    seen = None
    for df in trips:
        own = df.select(sides).select("s.*")
        seen = own if seen is None else seen.unionByName(own)
    known = seen.where(F.col("area").isNotNull() & F.col("tract").rlike(r"\S"))
    limits = known.groupBy("tract").agg(F.min("area").alias("tract_area"), F.max("area").alias("_last"))
    return limits.where(F.col("tract_area") == F.col("_last")).drop("_last")


def repair_areas(trips: DataFrame, tracts: DataFrame) -> DataFrame:
    """``trips`` with plain area numbers, taken from the census tract where the area is missing.

    Adds ``as_sent``: whether both area texts already were what they are now.  An area that stays
    unknown keeps its text.
    """
    tracts = bounded_broadcast(tracts)
    out, same = trips, F.lit(True)
    for side in SIDES:
        own = tracts.select(F.col("tract").alias(f"_{side}"), F.col("tract_area").alias(f"_{side}_area"))
        out = out.join(own, F.col(f"{side}_census_tract") == F.col(f"_{side}"), "left")
    for side in SIDES:
        text = F.col(f"{side}_community_area")
        number = F.coalesce(area_number(text), F.col(f"_{side}_area"), text)
        same = same & text.eqNullSafe(number)
        out = out.withColumn(f"_{side}_new", number)
    out = out.withColumn("as_sent", same)
    return out.select(*[F.col(f"_{c.split('_')[0]}_new").alias(c) if c in ("pickup_community_area", "dropoff_community_area") else c
                        for c in trips.columns], "as_sent")


def recovered_routes(repaired: DataFrame, areas: DataFrame, ridetype: str) -> DataFrame:
    """Trips per named route that count anyway, and that count only since their areas were repaired."""
    named = with_area_names(repaired, areas)
    return (named.groupBy("pickup_area", "dropoff_area")
            .agg(F.count_if("as_sent").alias("trips_kept"), F.count_if(~F.col("as_sent")).alias("trips_recovered"))
            .select(F.lit(ridetype).alias("ridetype"), "pickup_area", "dropoff_area", "trips_kept", "trips_recovered"))
