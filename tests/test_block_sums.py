"""Block sums of tiles whose edges do not fall on block edges, against a plain sum over pixels."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import grid


def _tiles(spark, rnd, side, across):
    """Tiles (side x side, the last ones smaller) of one made-up raster, and its pixels by place."""
    rows, pixels, size = [], {}, side * across - 2
    for tr in range(across):
        for tc in range(across):
            h, w = min(side, size - tr * side), min(side, size - tc * side)
            values = [rnd.choice([1.0, 2.5, -9.0, math.nan, None, 7.0]) for _ in range(h * w)]
            if (tr, tc) == (0, 1):
                values = values[:-w - 1]  # a tile that was cut short
            rows.append((1, 1, tr, tc, w, h, values))
            pixels |= {(tr * side + i // w, tc * side + i % w): v for i, v in enumerate(values)}
    rows += [rows[0], (1, 1, 90, 0, side, side, None), (1, 1, 91, 0, side, side, [])]
    df = spark.createDataFrame(rows, "raster_id long, band int, tile_row int, tile_col int, width int, height int, pixel_values array<float>")
    return df.withColumns({"g_tile_width": F.lit(side), "g_tile_height": F.lit(side), "g_nodata": F.lit(-9.0)}), pixels


@pytest.mark.parametrize("side, block", [(5, 8), (8, 3), (6, 6), (7, 50)])
def test_tiles_that_do_not_divide_the_block(spark, side, block):
    tiles, pixels = _tiles(spark, random.Random(side * block), side, 4)
    want = defaultdict(lambda: [0, 0.0])
    for (row, col), v in pixels.items():
        total = want[row // block, col // block]
        if v is not None and not math.isnan(v) and v != -9.0:
            total[0] += 1
            total[1] += v
    got = {(r.block_row, r.block_col): [r.valid_pixels, r.total or 0.0] for r in grid.block_sums(tiles, block).collect()}
    assert got == dict(want)
    assert {tuple(r) for r in grid.touched_blocks(tiles, block).collect()} == set(want)
