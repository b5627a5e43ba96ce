"""Job market metrics within commuting distance of each institution."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.places import state_name
from gradyield.models.entities import get_latest_postings
from gradyield.operators.joins import attach
from gradyield.operators.quantiles import exact_quantiles
from gradyield.session import materialize

EARTH_RADIUS_KM = 6371.0

_CITY_KEY = ["city", "state"]
_NEIGHBOUR_OFFSETS_SQL = ", ".join(
    f"named_struct('x', {x}, 'y', {y}, 'z', {z})"
    for x, y, z in itertools.product((-1, 0, 1), repeat=3)
)


def summarize_nearby_jobs(
    institutions: DataFrame, jobs: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Return each institution's location and postings, employers and mean pay within ``radius_km``.

    Institutions have no coordinates, so each uses the median coordinates of its city's postings.
    If there are none, all its metrics are null. The spatial join runs per city rather than per
    institution, on a 3D Cartesian grid that needs no special handling for the poles or date line.
    """
    geocoded_postings = materialize(
        get_latest_postings(
            jobs, *_CITY_KEY, "latitude", "longitude", "company", "salary_avg"
        )
        .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .withColumn("state", state_name("state")),
        "placed-postings",
    )
    institution_cities = institutions.select(
        "institution_id", "city", state_name("state").alias("state")
    )
    city_postings = geocoded_postings.join(
        institution_cities.select(*_CITY_KEY).distinct(), _CITY_KEY, "left_semi"
    )
    median_lat, median_lon = (
        exact_quantiles(city_postings, _CITY_KEY, axis, {"median": 0.5}).selectExpr(
            *_CITY_KEY, f"median AS {axis}"
        )
        for axis in ("latitude", "longitude")
    )
    city_centres = materialize(median_lat.join(median_lon, _CITY_KEY), "town-centres")

    chord_length = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    job_locations = geocoded_postings.groupBy("latitude", "longitude", "company").agg(
        F.count("*").alias("postings"),
        F.sum("salary_avg").alias("pay"),
        F.count("salary_avg").alias("paid"),
    )
    job_locations = _to_unit_vector(job_locations, "spot").withColumn(
        "cube",
        F.array(*(F.floor(F.col("spot")[axis] / chord_length) for axis in "xyz")),
    )
    search_cells = _to_unit_vector(city_centres, "centre").selectExpr(
        "*", f"explode(array({_NEIGHBOUR_OFFSETS_SQL})) AS step"
    )
    search_cells = search_cells.withColumn(
        "cube",
        F.array(
            *(
                F.floor(F.col("centre")[a] / chord_length) + F.col("step")[a]
                for a in "xyz"
            )
        ),
    )
    squared_distance = sum(
        (F.col("spot")[axis] - F.col("centre")[axis]) ** 2 for axis in "xyz"
    )
    nearby_stats = (
        job_locations.join(search_cells, "cube")
        .filter(squared_distance <= chord_length**2)
        .groupBy(*_CITY_KEY)
        .agg(
            F.sum("postings").alias("nearby_postings"),
            F.count_distinct("company").alias("nearby_employers"),
            F.try_divide(F.sum("pay"), F.sum("paid")).alias("avg_nearby_salary"),
        )
    )
    city_stats = city_centres.join(nearby_stats, _CITY_KEY, "left").fillna(
        0, ["nearby_postings", "nearby_employers"]
    )
    return attach(institution_cities, city_stats, _CITY_KEY, "left").drop(*_CITY_KEY)


def _to_unit_vector(df: DataFrame, output_col: str) -> DataFrame:
    """Replace latitude and longitude with an (x, y, z) struct on the unit sphere."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    coords = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    point = F.struct(*(value.alias(axis) for axis, value in zip("xyz", coords)))
    return df.withColumn(output_col, point).drop("latitude", "longitude")
