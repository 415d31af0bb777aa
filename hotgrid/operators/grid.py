"""Raster grid operators: block windows, block sums, subdivision, retiling.

A block (window) is a pixel rectangle ``(col_off, row_off, width, height)``
of a raster's grid; blocks of size B start at multiples of B and are clipped
at the right and bottom edges.  Block sums are computed from tiles: the part
of a tile in each block is sliced out of the tile's array, row by row, and
reduced to (valid count, sum) in place.  Pixels are visited once, never
exploded into rows, and the sums are partial per tile before anything is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from hotgrid.sources.raster import TILE_KEY, grid_of, is_valid, mask_array, tile_origin


def ceil_div(a: Column, b: Column | int) -> Column:
    """Integer ceiling of a / b for positive b."""
    b = b if isinstance(b, Column) else F.lit(b)
    return F.floor((a + b - 1) / b)


def clipped(size: Column, off: Column, block: int) -> Column:
    """Width (or height) of a window at ``off``, clipped to the raster ``size``."""
    return F.least(F.lit(block), size - off).cast("int")


def block_windows(catalogue: DataFrame, block: int = 128) -> DataFrame:
    """Every block window of every raster's full grid, in row-major order.

    Columns: raster_id, block_row, block_col, window_index, col_off, row_off,
    width, height.  Rows of blocks are generated first and spread over the
    cluster before the columns are, so a large raster is not enumerated by a
    single task.
    """
    rows = catalogue.select(
        "raster_id", F.col("width").alias("r_width"), F.col("height").alias("r_height"),
        ceil_div(F.col("width"), block).alias("n_cols"),
        F.explode(F.sequence(F.lit(0), (ceil_div(F.col("height"), block) - 1).cast("int")))
        .alias("block_row"))
    rows = rows.repartition("raster_id", "block_row")
    cells = rows.withColumn("block_col", F.explode(F.sequence(F.lit(0), (F.col("n_cols") - 1).cast("int"))))
    return cells.select(
        "raster_id", F.col("block_row").cast("int"), F.col("block_col").cast("int"),
        (F.col("block_row") * F.col("n_cols") + F.col("block_col")).cast("bigint").alias("window_index"),
        (F.col("block_col") * block).cast("int").alias("col_off"),
        (F.col("block_row") * block).cast("int").alias("row_off"),
        clipped(F.col("r_width"), F.col("block_col") * block, block).alias("width"),
        clipped(F.col("r_height"), F.col("block_row") * block, block).alias("height"))


def window_count(width: Column, height: Column, block: int) -> Column:
    """Number of block windows of a raster, clipped edge windows included."""
    return (ceil_div(width, block) * ceil_div(height, block)).cast("bigint")


def raster_bounds(prefix: str = "") -> dict[str, Column]:
    """left, bottom, right, top of a raster from its catalogue columns."""
    p = prefix
    return {
        "left": F.col(p + "origin_lon"),
        "bottom": F.col(p + "origin_lat") + F.col(p + "height") * F.col(p + "pixel_height"),
        "right": F.col(p + "origin_lon") + F.col(p + "width") * F.col(p + "pixel_width"),
        "top": F.col(p + "origin_lat"),
    }


def block_centre(block_row: Column, block_col: Column, block: int, prefix: str = "g_") -> tuple[Column, Column]:
    """lon, lat of the centre of a block window clipped to the raster extent."""
    p = prefix
    w = clipped(F.col(p + "width"), block_col * block, block)
    h = clipped(F.col(p + "height"), block_row * block, block)
    lon = F.col(p + "origin_lon") + (block_col * block + w / 2.0) * F.col(p + "pixel_width")
    lat = F.col(p + "origin_lat") + (block_row * block + h / 2.0) * F.col(p + "pixel_height")
    return lon, lat


def window_bounds(windows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add left, bottom, right, top in degrees to block windows of catalogued rasters.

    ``windows`` has raster_id, col_off, row_off, width and height; the
    catalogue side has one row per raster and is broadcast after a size check.
    """
    g = windows.join(grid_of(catalogue), "raster_id")
    left = F.col("g_origin_lon") + F.col("col_off") * F.col("g_pixel_width")
    top = F.col("g_origin_lat") + F.col("row_off") * F.col("g_pixel_height")
    out = g.withColumns({
        "left": left, "top": top,
        "right": left + F.col("width") * F.col("g_pixel_width"),
        "bottom": top + F.col("height") * F.col("g_pixel_height")})
    return out.drop(*[c for c in out.columns if c.startswith("g_")])


def window_centre(bounds: DataFrame) -> DataFrame:
    """Add the midpoint (lon, lat) of each window's bounds; no population weighting."""
    return bounds.withColumns({"lon": (F.col("left") + F.col("right")) / 2,
                               "lat": (F.col("bottom") + F.col("top")) / 2})


def subdivide(windows: DataFrame, parts: int = 16) -> DataFrame:
    """Split each window into a sqrt(parts) x sqrt(parts) grid of sub-windows.

    Sub-windows have side ``ceil(block / sqrt(parts))`` with ``block`` the
    larger of the window's sides before clipping (given as ``block_size``),
    are clipped to the window, and those with no area are dropped, so they
    tile each window exactly.  Expects block_row, block_col, col_off, row_off,
    width, height and block_size.
    """
    side = int(round(parts ** 0.5))
    if side * side != parts:
        raise ValueError(f"parts must be a square number, not {parts}")
    step = F.floor((F.col("block_size") + side - 1) / side)
    subs = (windows
            .withColumn("sub_row", F.explode(F.sequence(F.lit(0), F.lit(side - 1))))
            .withColumn("sub_col", F.explode(F.sequence(F.lit(0), F.lit(side - 1)))))
    right = F.col("col_off") + F.col("width")
    bottom = F.col("row_off") + F.col("height")
    sub_col_off = F.col("col_off") + step * F.col("sub_col")
    sub_row_off = F.col("row_off") + step * F.col("sub_row")
    out = subs.select(
        "block_row", "block_col", F.col("sub_row").cast("int"), F.col("sub_col").cast("int"),
        sub_col_off.cast("int").alias("s_col_off"), sub_row_off.cast("int").alias("s_row_off"),
        F.least(step, right - sub_col_off).cast("int").alias("s_width"),
        F.least(step, bottom - sub_row_off).cast("int").alias("s_height"))
    return out.filter((F.col("s_width") > 0) & (F.col("s_height") > 0)).select(
        "block_row", "block_col", "sub_row", "sub_col",
        F.col("s_col_off").alias("col_off"), F.col("s_row_off").alias("row_off"),
        F.col("s_width").alias("width"), F.col("s_height").alias("height"))


def _tile_extent(block: int) -> tuple[Column, Column, Column, Column]:
    """First and last block row and column touched by a tile's stored array."""
    row0, col0 = tile_origin()
    n = F.size("pixel_values")
    last_row = row0 + F.floor((n - 1) / F.col("width"))
    last_col = col0 + F.least(n, F.col("width")) - 1
    return (F.floor(row0 / block), F.floor(last_row / block),
            F.floor(col0 / block), F.floor(last_col / block))


def _stored(tiles: DataFrame) -> DataFrame:
    return tiles.filter(F.col("pixel_values").isNotNull() & (F.col("width") > 0) & (F.size("pixel_values") > 0))


def _touched(block: int) -> Column:
    """Array of the blocks (r, c) that a tile's stored pixels touch."""
    br0, br1, bc0, bc1 = _tile_extent(block)
    return F.flatten(F.transform(F.sequence(br0, br1), lambda r: F.transform(
        F.sequence(bc0, bc1), lambda c: F.struct(r.alias("r"), c.alias("c")))))


def touched_blocks(tiles: DataFrame, block: int) -> DataFrame:
    """Distinct blocks (block_row, block_col) that hold a stored pixel of tiles with grid."""
    return _stored(tiles).select(F.explode(_touched(block)).alias("b")).select(
        F.col("b.r").cast("int").alias("block_row"), F.col("b.c").cast("int").alias("block_col")).distinct()


def tile_block_sums(tiles: DataFrame, block: int) -> DataFrame:
    """Partial block sums of tiles with grid: one row per tile row and block it touches.

    Columns: the tile key, block_row, block_col, valid_pixels, total (the sum
    of valid pixels, 0.0 when none).  A block's share of each pixel row is one
    slice of the tile's array, so every pixel is visited once however many
    blocks the tile touches.  Copies of a tile give equal rows, which the
    caller drops by key: pixel arrays are never shuffled.
    """
    row0, col0 = tile_origin()
    return sums_in_blocks(tiles, TILE_KEY, row0, col0, F.col("g_nodata"), blocks_of_grid(block), blocks_of_grid(block))


@dataclass(frozen=True)
class Axis:
    """How an array's pixels fall into blocks along one axis.

    ``block_of`` gives a pixel's block, ``first_of`` the first pixel at or after
    a block's beginning, and ``count`` the number of blocks, if it is limited.
    """

    block_of: Callable[[Column], Column]
    first_of: Callable[[Column], Column]
    count: Column | None = None


def blocks_of_grid(block: int) -> Axis:
    """Blocks of ``block`` pixels on the array's own grid."""
    return Axis(lambda pixel: F.floor(pixel / block), lambda b: b * block)


def blocks_of_other_grid(origin: Column, pixel: Column, target_origin: float, target_pixel: float, target_size: int,
                         block: int, tolerance: float = 1e-9) -> Axis:
    """Blocks of another grid that hold the centres of the array's pixels.

    Both pixel sizes have the sign of their axis.  A centre closer than
    ``tolerance`` (in degrees) to a block's edge belongs to the block after it.
    """
    slack = tolerance / abs(target_pixel)

    def first_of(b):
        edge = F.least(b * block, F.lit(target_size)) - slack
        return F.ceil((edge * target_pixel + target_origin - origin) / pixel - 0.5)

    def block_of(index):
        return F.floor(((origin + (index + 0.5) * pixel - target_origin) / target_pixel + slack) / block)

    return Axis(block_of, first_of, F.lit(-(-target_size // block)))


def sums_in_blocks(arrays: DataFrame, keys: Sequence[str], row0: Column, col0: Column, nodata: Column,
                   rows: Axis, cols: Axis) -> DataFrame:
    """Partial sums per block of arrays with ``width`` and row-major ``pixel_values``.

    The array's first pixel is ``row0``, ``col0``.  Returns one row per array and
    block that it touches: the keys, block_row, block_col, valid_pixels and
    total (0.0 without valid pixels).  Arrays are sliced, never exploded.
    """
    values, width = F.col("pixel_values"), F.col("width")
    height = F.ceil(F.size(values) / width)
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("s"))

    def touched(axis, first, last):
        low, high = axis.block_of(first), axis.block_of(last)
        if axis.count is not None:
            low, high = F.greatest(low, F.lit(0)), F.least(high, axis.count - 1)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))

    def add(acc, x):
        more = F.struct((acc["n"] + 1).alias("n"), (acc["s"] + x.cast("double")).alias("s"))
        return F.when(is_valid(x, nodata), more).otherwise(acc)

    def piece(r, c):
        top, bottom = F.greatest(rows.first_of(r) - row0, F.lit(0)), F.least(rows.first_of(r + 1) - row0, height)
        left, right = F.greatest(cols.first_of(c) - col0, F.lit(0)), F.least(cols.first_of(c + 1) - col0, width)
        lines = F.when(top < bottom, F.sequence(top, bottom - 1)).otherwise(F.array().cast("array<bigint>"))
        share = F.aggregate(lines, zero, lambda acc, row: F.aggregate(
            F.slice(values, (row * width + left + 1).cast("int"), F.greatest(right - left, F.lit(0)).cast("int")), acc, add))
        return F.struct(r.alias("r"), c.alias("c"), share.alias("a"))

    last_col = col0 + F.least(F.size(values), width) - 1
    pieces = F.flatten(F.transform(touched(rows, row0, row0 + F.floor((F.size(values) - 1) / width)), lambda r: F.transform(
        touched(cols, col0, last_col), lambda c: piece(r, c))))
    return _stored(arrays).select(*keys, F.explode(pieces).alias("p")).select(
        *keys, F.col("p.r").cast("int").alias("block_row"), F.col("p.c").cast("int").alias("block_col"),
        F.col("p.a.n").alias("valid_pixels"), F.col("p.a.s").alias("total"))


def block_sums(tiles: DataFrame, block: int = 128) -> DataFrame:
    """Sum valid pixels per raster and block of tiles with grid (copies allowed).

    One row per raster and block holding at least one stored pixel:
    raster_id, block_row, block_col, valid_pixels, total (NULL when the block
    has no valid pixel).  The totals of a raster add up to the sum of its
    valid pixels.
    """
    parts = tile_block_sums(tiles, block).dropDuplicates([*TILE_KEY, "block_row", "block_col"])
    summed = parts.groupBy("raster_id", "block_row", "block_col").agg(
        F.sum("valid_pixels").cast("bigint").alias("valid_pixels"), F.sum("total").alias("total"))
    return summed.withColumn("total", F.when(F.col("valid_pixels") > 0, F.col("total")))


def coarser_sums(sums: DataFrame, factor: int) -> DataFrame:
    """Block sums at ``factor`` times the block size, from finer block sums."""
    coarse = sums.groupBy(
        "raster_id", F.floor(F.col("block_row") / factor).cast("int").alias("block_row"),
        F.floor(F.col("block_col") / factor).cast("int").alias("block_col")).agg(
        F.sum("valid_pixels").cast("bigint").alias("valid_pixels"), F.sum("total").alias("total"))
    return coarse.withColumn("total", F.when(F.col("valid_pixels") > 0, F.col("total")))


def _assemble(cells: DataFrame) -> DataFrame:
    """Replace the ``pieces`` of each cell (top, left, width, values) by one dense row-major array; gaps are NULL.

    Where pieces overlap the first one stays.  Cells go to the Python workers
    one at a time, so that a worker never holds more than one, whatever the
    number of rows in an Arrow batch.  The function is defined here so that it
    is shipped to the workers by value.
    """
    def assemble(cell: pa.Table) -> pa.Table:
        batch = cell.combine_chunks().to_batches()[0]
        parts = batch.column("pieces").flatten()
        tops, lefts, sizes = (parts.field(i).to_numpy() for i in range(3))
        arrays, shape = parts.field(3), (batch.column("height")[0].as_py(), batch.column("width")[0].as_py())
        dense, known = np.zeros(shape, np.float32), np.zeros(shape, bool)
        for i in range(len(parts) - 1, -1, -1):
            values = arrays[i].values
            at = np.arange(len(values))
            at = (tops[i] + at // sizes[i], lefts[i] + at % sizes[i])
            known[at] = values.is_valid().to_numpy(zero_copy_only=False)
            dense[at] = values.fill_null(0).to_numpy()
        pixels = pa.ListArray.from_arrays(pa.array([0, dense.size], pa.int32()), pa.array(dense.ravel(), mask=~known.ravel()))
        return pa.Table.from_arrays([*(batch.column(c) for c in keys), pixels], [*keys, "pixel_values"])

    keys = [c for c in cells.columns if c != "pieces"]
    schema = StructType([*(cells.schema[c] for c in keys), StructField("pixel_values", ArrayType(FloatType()))])
    return cells.groupBy(*keys).applyInArrow(assemble, schema)


def retile(tiles: DataFrame, size: int) -> DataFrame:
    """Cut the masked pixels of distinct tiles with grid into numbered ``size`` x ``size`` cells.

    One row per raster and cell that holds a stored pixel, with one row-major
    array.  Cells are clipped at the raster edge; an element is NULL where no
    tile has a valid pixel.  Each tile sends one array slice to every cell that
    it touches, so a cell gathers at most size * size values from distinct tiles.
    """
    row0, col0 = tile_origin()
    n, width = F.size("pixel_values"), F.col("width")
    height = F.ceil(n / width)
    row, col = F.col("cell.r") * size, F.col("cell.c") * size
    top, left = F.greatest(row, row0), F.greatest(col, col0)
    bottom, right = F.least(row + size, row0 + height), F.least(col + size, col0 + width, col0 + n)
    lines = F.transform(F.sequence(top - row0, bottom - row0 - 1), lambda r: F.slice(
        "pixel_values", (r * width + left - col0 + 1).cast("int"), (right - left).cast("int")))
    piece = F.struct((top - row).cast("int").alias("top"), (left - col).cast("int").alias("left"),
                     (right - left).cast("int").alias("width"), mask_array(F.flatten(lines), F.col("g_nodata")).alias("values"))
    parts = _stored(tiles).select("*", F.explode(_touched(size)).alias("cell")).withColumn("piece", piece).select(
        "raster_id", F.col("cell.r").cast("int").alias("cell_row"), F.col("cell.c").cast("int").alias("cell_col"),
        clipped(F.col("g_width"), col, size).alias("width"), clipped(F.col("g_height"), row, size).alias("height"), "piece")
    cells = parts.where(F.size("piece.values") > 0).groupBy("raster_id", "cell_row", "cell_col", "width", "height").agg(
        F.array_sort(F.collect_list("piece")).alias("pieces"))
    return _assemble(cells)
