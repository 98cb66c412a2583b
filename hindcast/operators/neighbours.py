"""Nearest sites on the globe, and what their scores say about a new site.

Sites are points of the unit sphere inside nested cubes, each level half as wide as
the one above. The smallest cube around a site that holds enough others bounds the
distance of its neighbours; all of them then lie in the cubes next to its own, one
level up. Sites thus meet only those around them, in one join on equal cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.functions.columns import is_number

LEVELS = 20  # the smallest cubes are about 12 metres wide


def _cube(level: Column, axis: str) -> Column:
    """Number of the cube along one axis; the sphere spans two units."""
    parts = F.pow(F.lit(2.0), level)
    return F.least(F.floor((F.col(axis) + 1) / 2 * parts), parts - 1).cast("int")


def nearest_sites(sites: DataFrame, k: int = 5) -> DataFrame:
    """``location_id`` and ``neighbour_id`` of the ``k`` closest other sites, lower ids first on ties.

    ``sites`` has unique ids and coordinates in degrees; a site without them has no
    neighbours and is none. Of sites at the very same place only the first k + 1 can
    be anyone's neighbours, so a crowded place costs no more than others.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = sites.filter(is_number("latitude") & is_number("longitude")).select(
        "location_id", lat.alias("lat"), lon.alias("lon"), *[c.alias(a) for a, c in axes.items()]
    )
    at_level = lambda level: [_cube(level, a).alias(f"c{a}") for a in axes]
    cube = ["level", "cx", "cy", "cz"]
    every = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).select("*", *at_level(F.col("level")))

    full = every.groupBy(*cube).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
    finest = every.join(full, cube, "left_semi").groupBy("location_id").agg(F.max("level").alias("finest"))
    search = F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))
    asking = points.join(finest, "location_id", "left").withColumn("level", search).select("*", *at_level(F.col("level")))
    for axis in axes:
        around = F.array(*[F.col(f"c{axis}") + d for d in (-1, 0, 1)])
        asking = asking.withColumn(f"c{axis}", F.explode(around))

    place = Window.partitionBy("level", "lat", "lon").orderBy("location_id")
    others = every.withColumn("nth", F.row_number().over(place)).filter(F.col("nth") <= k + 1)
    others = others.select(*cube, F.col("location_id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    met = asking.join(others, cube).filter(F.col("location_id") != F.col("neighbour_id"))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    distance = half("lat", "lat2") + F.cos("lat") * F.cos("lat2") * half("lon", "lon2")  # grows with the angle
    closest = Window.partitionBy("location_id").orderBy("distance", "neighbour_id")
    ranked = met.withColumn("distance", distance).withColumn("nth", F.row_number().over(closest))
    return ranked.filter(F.col("nth") <= k).select("location_id", "neighbour_id")


def site_scores(detailed: DataFrame) -> DataFrame:
    """Scored rows and their summed errors per site, horizon and provider."""
    return detailed.filter(F.col("abs_error_c").isNotNull()).groupBy("location_id", "horizon_days", "provider").agg(
        F.count(F.lit(1)).alias("n"), F.sum("abs_error_c").alias("total")
    )


def new_site_choice(scores: DataFrame, locations: DataFrame, neighbours: int = 5) -> DataFrame:
    """The provider that a site's neighbours recommend, beside the one its own scores favour.

    ``scores`` is what ``site_scores`` returns; it is read several times and should be stored.
    Sites and their neighbours are small and stored as checkpoints.
    """
    key = ["location_id", "horizon_days"]
    mean = F.col("total") / F.col("n")
    best = F.struct(F.round(mean, 9), F.col("provider"))
    sites = locations.join(scores, "location_id", "left_semi").filter(is_number("latitude") & is_number("longitude"))
    sites = sites.select("location_id", "latitude", "longitude").checkpoint()
    pairs = nearest_sites(sites, neighbours).checkpoint()
    lent = scores.withColumnRenamed("location_id", "neighbour_id").join(pairs, "neighbour_id")
    pooled = lent.groupBy(*key, "provider").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    chosen = pooled.groupBy(*key).agg(F.min_by("provider", best).alias("chosen_provider"))
    own = scores.join(sites.select("location_id"), "location_id", "left_semi").join(chosen, key, "left")
    is_chosen = F.col("provider") == F.col("chosen_provider")
    return own.groupBy(*key).agg(
        F.first("chosen_provider").alias("chosen_provider"),
        F.max(F.when(is_chosen, mean)).alias("chosen_mae_c"),
        F.min_by("provider", best).alias("own_provider"),
        F.min_by(mean, best).alias("own_mae_c"),
    )
