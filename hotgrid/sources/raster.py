"""Rasters stored as tiles: the catalogue, tile reads and pixel scans.

A raster is described by one catalogue row (size, tile size, origin, pixel
size, CRS, nodata sentinel) and stored as rows of band-1 tiles holding their
pixels row-major in ``pixel_values``.  Element i of a tile is raster pixel
``(tile_row * tile_height + i div width, tile_col * tile_width + i mod width)``,
with the tile sizes from the catalogue and ``width`` from the tile row.

Tiles may arrive twice as exact copies (dropped by key), may be unreadable
(NULL ``pixel_values``, ignored) and may be absent (no data there).  A pixel
is valid unless it is NaN or equals the raster's nodata value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import read_table, spread

TILE_KEY = ["raster_id", "band", "tile_row", "tile_col"]
GRID_COLS = ["width", "height", "tile_width", "tile_height", "origin_lon", "origin_lat",
             "pixel_width", "pixel_height", "crs", "nodata"]


def read_catalogue(spark: SparkSession, base_dir: str, name: str = "rasters") -> DataFrame:
    """The raster catalogue: one row per raster."""
    return read_table(spark, base_dir, name)


def read_tiles(spark: SparkSession, base_dir: str, name: str = "raster_tiles") -> DataFrame:
    """All stored tile rows, copies included."""
    return read_table(spark, base_dir, name)


def spread_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles spread over the cores before pixel-level work (see ``session.spread``)."""
    return spread(tiles)


def raster_headers(catalogue: DataFrame, ids) -> dict[int, dict]:
    """Catalogue rows of the given rasters as dicts, read in one small query."""
    ids = list(ids)
    rows = catalogue.filter(F.col("raster_id").isin(ids)).limit(2 * len(ids) + 1).collect()
    found: dict[int, dict] = {}
    for r in rows:
        if r.raster_id in found:
            raise KeyError(f"raster {r.raster_id} is in the catalogue more than once")
        found[r.raster_id] = r.asDict()
    missing = [i for i in ids if i not in found]
    if missing:
        raise KeyError(f"rasters {missing} are not in the catalogue")
    return found


def raster_header(catalogue: DataFrame, raster_id: int) -> dict:
    """The catalogue row of one raster as a dict (a raster header, a few fields)."""
    return raster_headers(catalogue, [raster_id])[raster_id]


def distinct_tiles(tiles: DataFrame) -> DataFrame:
    """One row per tile key; rows that share a key are exact copies.

    Takes tiles as read from Parquet.  Copies are found by their key and their
    place in the files, and only the places of surplus rows are compared with
    the tiles, so pixel arrays are neither shuffled nor sorted while those fit
    a broadcast.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    keys = tiles.select(*TILE_KEY, place.alias("place"))
    first = keys.groupBy(*[F.col(c).alias(f"first_{c}") for c in TILE_KEY]).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in TILE_KEY]
    surplus = keys.join(bounded_broadcast(first), same).where(F.col("place") != F.col("first")).select("place")
    return tiles.select("*", place.alias("place")).join(bounded_broadcast(surplus), "place", "left_anti").drop("place")


def grid_of(catalogue: DataFrame, prefix: str = "g_") -> DataFrame:
    """Catalogue columns a tile needs, renamed with ``prefix``, marked for broadcast."""
    cols = [F.col("raster_id")] + [F.col(c).alias(prefix + c) for c in GRID_COLS]
    return bounded_broadcast(catalogue.select(*cols))


def with_grid(tiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach each tile's raster grid (``g_*`` columns); unknown rasters drop out."""
    return tiles.join(grid_of(catalogue), "raster_id", "inner")


def is_valid(value: Column, nodata: Column) -> Column:
    """A pixel is valid unless NULL, NaN or equal to the nodata value."""
    return value.isNotNull() & ~F.isnan(value) & (nodata.isNull() | (value.cast("double") != nodata))


def masked(value: Column, nodata: Column) -> Column:
    """The pixel value, or NULL when it is NaN or the nodata value."""
    return F.when(is_valid(value, nodata), value)


def mask_array(values: Column, nodata: Column) -> Column:
    """``pixel_values`` with NaN and nodata elements replaced by NULL."""
    return F.transform(values, lambda x: masked(x, nodata))


def tile_origin(prefix: str = "g_") -> tuple[Column, Column]:
    """Raster row and column of a tile's first pixel."""
    return (F.col("tile_row") * F.col(prefix + "tile_height"),
            F.col("tile_col") * F.col(prefix + "tile_width"))


def tile_pixels(tiles: DataFrame, catalogue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored pixel: raster_id, px_row, px_col, the raw ``value``.

    Takes distinct tiles with their grid (``with_grid``); the grid columns and
    ``keep`` stay on each pixel row for the caller to use.
    """
    row0, col0 = tile_origin()
    exploded = tiles.filter(F.col("pixel_values").isNotNull() & (F.col("width") > 0)).select(
        "*", F.posexplode("pixel_values").alias("__i", "value"))
    return exploded.select(
        "raster_id",
        (row0 + F.floor(F.col("__i") / F.col("width"))).cast("int").alias("px_row"),
        (col0 + F.pmod(F.col("__i"), F.col("width"))).cast("int").alias("px_col"),
        "value", *[c for c in exploded.columns if c.startswith("g_")], *keep)


def pixel_centres(pixels: DataFrame, prefix: str = "g_") -> DataFrame:
    """Add lon and lat of each pixel's centre; the column gives longitude."""
    return pixels.withColumns({
        "lon": F.col(prefix + "origin_lon") + (F.col("px_col") + 0.5) * F.col(prefix + "pixel_width"),
        "lat": F.col(prefix + "origin_lat") + (F.col("px_row") + 0.5) * F.col(prefix + "pixel_height"),
    })


def catalogue_ids(catalogue: DataFrame, ids) -> DataFrame:
    """Catalogue rows of the given raster ids."""
    return catalogue.filter(F.col("raster_id").isin(list(ids)))
