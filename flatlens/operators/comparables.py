"""Model-free price estimates from a listing's k nearest neighbours with the same layout.

In a dense city, nearly all pairs in a neighbourhood lie within the search radius. To limit the candidate pairs,
listings with the same coordinates are grouped into one *location*, and the search radius starts at one metre and
expands only for the locations that don't have enough neighbours yet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    get,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from flatlens.frames import union_all
from flatlens.functions import geo
from flatlens.markets import UNKNOWN
from flatlens.operators.features import has_valid_price
from flatlens.operators.joins import lookup_join, salted_join
from flatlens.operators.ordering import top_per_group
from flatlens.session import checkpoint_to_shared_dir

DEFAULT_COMPARABLE_COUNT = 5
MAX_METRES = 1_000

_RADIUS_GROWTH_FACTOR = 4
_SEGMENT_KEY = ("market", "disposition")
_LOCATION_KEY = (*_SEGMENT_KEY, "latitude", "longitude")


def comparable_listings(
    inputs: DataFrame, k: int = DEFAULT_COMPARABLE_COUNT, max_metres: int = MAX_METRES
) -> DataFrame:
    """Find comparables and estimate a price for each listing with a valid price, layout and coordinates.

    The comparables are the ``k`` nearest such listings of the same market and layout within ``max_metres``, ordered by
    distance in whole metres and then by id. ``comparable_price`` is their median unit price times the listing's area.
    """
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    eligible = inputs.filter(
        has_valid_price() & (col("disposition") != UNKNOWN) & has_valid_coordinates
    )
    listings = checkpoint_to_shared_dir(
        eligible.select(*_LOCATION_KEY, "hash_id", "price", "usable_area", "unit_price")
    )
    nearest = _find_nearest_per_location(listings, k + 1, max_metres)
    comparables = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["hash_id"] != col("hash_id")),
        1,
        k,
    )
    joined = lookup_join(
        listings, nearest, _LOCATION_KEY, spread_by=["hash_id"]
    ).withColumn("others", comparables)

    count = size("others")
    unit_prices = sort_array("others.unit_price")
    median = (
        get(unit_prices, shiftright(count - 1, 1))
        + get(unit_prices, shiftright(count, 1))
    ) / 2
    return joined.select(
        "market",
        "hash_id",
        "price",
        col("others.hash_id").alias("comparable_ids"),
        get("others.metres", count - 1).alias("farthest_m"),
        (col("usable_area") * median).alias("comparable_price"),
    ).withColumn("price_ratio", try_divide("price", "comparable_price"))


def _find_nearest_per_location(
    listings: DataFrame, k: int, max_metres: int
) -> DataFrame:
    """Return the sorted ``nearest`` listings for each location, including those at the location itself.

    Ties are broken by id, so only the ``k`` smallest ids at each location are candidates.
    """
    candidates = checkpoint_to_shared_dir(
        top_per_group(listings, _LOCATION_KEY, ["hash_id"], k, "rank")
    )
    radii = [max_metres]
    while radii[0] > 1:
        radii.insert(0, math.ceil(radii[0] / _RADIUS_GROWTH_FACTOR))

    pending = candidates.filter("rank = 1")
    completed = []
    for radius in radii:
        results = checkpoint_to_shared_dir(
            _search_within_radius(pending.select(*_LOCATION_KEY), candidates, k, radius)
        )
        completed.append(results.filter(size("nearest") == k))
        pending = results.filter(size("nearest") < k)
    return union_all([*completed, pending])


def _search_within_radius(
    locations: DataFrame, candidates: DataFrame, k: int, radius: int
) -> DataFrame:
    """Find each location's ``nearest`` candidates within ``radius`` by joining on the eight closest 3D grid cells."""
    cell_size = 2 * (radius + 1)
    grid_coords = [
        coord / cell_size
        for coord in geo.to_cartesian_metres(col("latitude"), col("longitude"))
    ]

    def hash_cell(*offsets: float) -> Column:
        return xxhash64(
            *(floor(coord + offset) for coord, offset in zip(grid_coords, offsets))
        )

    shifts = (-0.5, 0.5)
    nearby_cells = array_distinct(
        array(*(hash_cell(x, y, z) for x in shifts for y in shifts for z in shifts))
    )
    candidate = struct("hash_id", "unit_price", "latitude", "longitude").alias("other")
    pairs = salted_join(
        candidates.select(*_SEGMENT_KEY, hash_cell(0, 0, 0).alias("cube"), candidate),
        locations.withColumn("cube", explode(nearby_cells)),
        [*_SEGMENT_KEY, "cube"],
        spread_by=["other"],
        how="inner",
    )
    haversine = geo.haversine_to_point(
        *map(col, _LOCATION_KEY[2:]), (col("other.latitude"), col("other.longitude"))
    )
    metres = F.round(geo.haversine_to_km(col("haversine")) * 1_000).cast("int")
    in_radius = (
        pairs.withColumn("haversine", haversine)
        .withColumn("metres", metres)
        .filter(col("metres") <= radius)
    )
    nearest = top_per_group(
        in_radius, _LOCATION_KEY, ["metres", "other.hash_id"], k, "rank"
    )
    sorted_neighbours = sort_array(
        collect_list(struct("metres", "other.hash_id", "other.unit_price"))
    )
    return nearest.groupBy(*_LOCATION_KEY).agg(sorted_neighbours.alias("nearest"))
