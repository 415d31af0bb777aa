"""Raster jobs: catalogue, tile checks, pixel scans, block sums and block points.

Rasters come as a catalogue table and a table of band-1 tiles.  Jobs take
the SparkSession and the folder holding both; raster ids and windows default
to the layers of the 2020 population grid (101 total population, 102 women
aged 80 and over, 103 the 2019 total population).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.numbers import lenient_number, log_scale
from hotgrid.operators import export, grid, measures
from hotgrid.operators.features import drop_empty
from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import run_folder
from hotgrid.sources import points as pts_src
from hotgrid.sources import raster as rs
from hotgrid.sources.topics import META_TOPIC, POINT_TOPIC, publish

POP_RASTER = 101
OLD_FEMALES_RASTER = 102
POP_2019_RASTER = 103
ALIGNMENT_COLS = ["width", "height", "origin_lon", "origin_lat", "pixel_width", "pixel_height", "crs"]


def _sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return rs.read_catalogue(spark, base_dir), rs.read_tiles(spark, base_dir)


def raster_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raster's grid, bounds, tile layout and how many of its tiles are stored."""
    cat, tiles = _sources(spark, base_dir)
    stored = (tiles.select(*rs.TILE_KEY).dropDuplicates(rs.TILE_KEY)
              .groupBy("raster_id").agg(F.count(F.lit(1)).alias("tiles_stored")))
    out = cat.join(stored, "raster_id", "left").withColumns(grid.raster_bounds())
    tile_count = (grid.ceil_div(F.col("width"), F.col("tile_width"))
                  * grid.ceil_div(F.col("height"), F.col("tile_height"))).cast("bigint")
    out = out.withColumns({"tile_count": tile_count,
                           "tiles_stored": F.coalesce(F.col("tiles_stored"), F.lit(0)).cast("bigint")})
    out = out.withColumn("coverage", F.when(F.col("tile_count") > 0,
                                            F.col("tiles_stored") / F.col("tile_count")))
    return out.select("raster_id", "width", "height", "tile_width", "tile_height", "left", "bottom",
                      "right", "top", "crs", "nodata", "tile_count", "tiles_stored", "coverage")


def metadata_messages(cat: DataFrame, block: int = 128) -> DataFrame:
    """The ingest's metadata message of each raster: size, block size, bounds, windows."""
    b = grid.raster_bounds()
    return cat.select(
        "raster_id", "width", "height", F.lit(block).alias("blockxsize"), F.lit(block).alias("blockysize"),
        F.array(b["left"], b["bottom"], b["right"], b["top"]).alias("bounds"),
        grid.window_count(F.col("width"), F.col("height"), block).alias("window_count"))


def raster_metadata_messages(spark: SparkSession, base_dir: str, block: int = 128,
                             target: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Metadata messages of all rasters, also published to the metadata topic."""
    cat = rs.read_catalogue(spark, base_dir)
    msgs = metadata_messages(cat, block)
    folder = target or run_folder(spark, "raster_metadata_messages")
    publish(msgs, META_TOPIC, folder,
            F.to_json(F.struct("width", "height", "blockxsize", "blockysize", "bounds", "window_count")),
            key=F.col("raster_id"), kafka_servers=kafka_servers)
    return msgs


def block_windows(spark: SparkSession, base_dir: str, block: int = 128) -> DataFrame:
    """All block windows of every raster's grid, row-major, edge blocks clipped."""
    return grid.block_windows(rs.read_catalogue(spark, base_dir), block)


def layer_alignment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of rasters: do they share one pixel grid?

    The catalogue has one row per raster file, so the pairs are few; the
    smaller side is broadcast only after its size is checked.
    """
    cat = rs.read_catalogue(spark, base_dir).select("raster_id", *ALIGNMENT_COLS)
    a = cat.select(*[F.col(c).alias(f"a_{c}") for c in cat.columns])
    b = bounded_broadcast(cat.select(*[F.col(c).alias(f"b_{c}") for c in cat.columns]))
    pairs = a.join(b, F.col("a_raster_id") < F.col("b_raster_id"))
    same = None
    for c in ALIGNMENT_COLS:
        term = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = term if same is None else same & term
    return pairs.select(F.col("a_raster_id").alias("raster_a"), F.col("b_raster_id").alias("raster_b"),
                        same.alias("aligned"))


def require_aligned(cat: DataFrame, ids) -> None:
    """Fail unless the given rasters share width, height, origin, pixel size and CRS."""
    found = rs.raster_headers(cat, ids)
    headers = [found[i] for i in ids]
    first = headers[0]
    for h in headers[1:]:
        diff = [c for c in ALIGNMENT_COLS if h[c] != first[c]]
        if diff:
            raise ValueError(f"rasters {first['raster_id']} and {h['raster_id']} are not aligned: "
                             f"{', '.join(diff)} differ")


def masked_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct stored tile with NaN and nodata pixels masked as NULL."""
    cat, tiles = _sources(spark, base_dir)
    t = rs.with_grid(rs.distinct_tiles(tiles), cat)
    return t.select(*rs.TILE_KEY, "width", "height",
                    rs.mask_array(F.col("pixel_values"), F.col("g_nodata")).alias("pixel_values"))


def tile_status(tiles: DataFrame, cat: DataFrame) -> DataFrame:
    """Per tile key: number of copies and the first problem found, or 'ok'."""
    content = F.xxhash64(F.col("width"), F.col("height"), F.col("pixel_values"),
                         F.col("pixel_values").isNull())
    keyed = tiles.groupBy(*rs.TILE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(content) != F.max(content)).alias("__conflict"),
        F.first("width").alias("width"), F.first("height").alias("height"),
        F.first(F.col("pixel_values").isNull()).alias("__null"),
        F.first(F.size("pixel_values")).alias("__len"))
    g = cat.select("raster_id", F.lit(True).alias("__known"), "width", "height", "tile_width",
                   "tile_height")
    g = g.select("raster_id", "__known", *[F.col(c).alias(f"r_{c}") for c in
                                             ("width", "height", "tile_width", "tile_height")])
    j = keyed.join(bounded_broadcast(g), "raster_id", "left")
    n_rows = grid.ceil_div(F.col("r_height"), F.col("r_tile_height"))
    n_cols = grid.ceil_div(F.col("r_width"), F.col("r_tile_width"))
    exp_w = F.least(F.col("r_tile_width"), F.col("r_width") - F.col("tile_col") * F.col("r_tile_width"))
    exp_h = F.least(F.col("r_tile_height"), F.col("r_height") - F.col("tile_row") * F.col("r_tile_height"))
    status = (F.when(F.col("__conflict"), "conflict")
              .when(F.col("__known").isNull(), "unknown_raster")
              .when((F.col("tile_row") < 0) | (F.col("tile_col") < 0) | (F.col("tile_row") >= n_rows)
                    | (F.col("tile_col") >= n_cols), "out_of_grid")
              .when((F.col("width") != exp_w) | (F.col("height") != exp_h), "bad_size")
              .when(F.col("__null"), "null_values")
              .when(F.col("__len") != F.col("width") * F.col("height"), "bad_length")
              .otherwise("ok"))
    return j.select(*rs.TILE_KEY, "copies", status.alias("status"))


def tile_validation(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct tile with its copy count and status; bad tiles are quarantined.

    Tiles whose status is not 'ok' are written, with all their stored rows,
    to a quarantine table so that scans can leave them out.
    """
    cat, tiles = _sources(spark, base_dir)
    status = tile_status(tiles, cat).checkpoint()
    bad = status.filter(F.col("status") != "ok")
    target = quarantine or f"{run_folder(spark, 'tile_validation')}/quarantine"
    tiles.join(bad.select(*rs.TILE_KEY, "status"), rs.TILE_KEY, "left_semi").join(
        bad.select(*rs.TILE_KEY, "status"), rs.TILE_KEY).write.mode("errorifexists").parquet(target)
    return status


def value_profile(tiles: DataFrame, cat: DataFrame) -> DataFrame:
    """Per raster: tile rows, distinct tiles, copies, unreadable tiles and pixel classes.

    Each tile row is reduced to its pixel counts in place; the counts of one
    tile key are merged (copies counted, their equal counts taken once) and
    then summed per raster: one scan, and no pixel array is shuffled.
    """
    nodata = F.col("g_nodata")
    zero = F.struct(*[F.lit(0).cast("bigint").alias(n) for n in
                      ("nodata", "nan", "neg", "zero", "pos")], F.lit(0.0).alias("s"))

    def step(a, x):
        is_nodata = nodata.isNotNull() & ~F.isnan(x) & (x.cast("double") == nodata)
        nan = F.isnan(x)
        valid = x.isNotNull() & ~nan & ~is_nodata
        return F.struct(
            (a["nodata"] + F.when(is_nodata, 1).otherwise(0)).alias("nodata"),
            (a["nan"] + F.when(nan, 1).otherwise(0)).alias("nan"),
            (a["neg"] + F.when(valid & (x < 0), 1).otherwise(0)).alias("neg"),
            (a["zero"] + F.when(valid & (x == 0), 1).otherwise(0)).alias("zero"),
            (a["pos"] + F.when(valid & (x > 0), 1).otherwise(0)).alias("pos"),
            (a["s"] + F.when(valid, x.cast("double")).otherwise(0.0)).alias("s"))

    per_row = tiles.join(grid_of_nodata(cat), "raster_id", "left").select(
        *rs.TILE_KEY, F.col("pixel_values").isNull().alias("is_null"),
        F.coalesce(F.size("pixel_values"), F.lit(0)).alias("n"),
        F.aggregate(F.coalesce(F.col("pixel_values"), F.array().cast("array<float>")), zero, step).alias("c"))
    per_tile = per_row.groupBy(*rs.TILE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("is_null").alias("is_null"),
        F.first("n").alias("n"), F.first("c").alias("c"))
    agg = per_tile.groupBy("raster_id").agg(
        F.sum("copies").alias("tile_rows"), F.count(F.lit(1)).alias("tiles"),
        F.count_if("is_null").alias("null_tiles"),
        F.sum("n").alias("pixels"), F.sum("c.nodata").alias("nodata_pixels"),
        F.sum("c.nan").alias("nan_pixels"), F.sum("c.neg").alias("negative_pixels"),
        F.sum("c.zero").alias("zero_pixels"), F.sum("c.pos").alias("positive_pixels"),
        F.sum("c.s").alias("valid_sum"))
    out = cat.select("raster_id").join(agg, "raster_id", "left")
    longs = ["tile_rows", "tiles", "null_tiles", "pixels", "nodata_pixels", "nan_pixels",
             "negative_pixels", "zero_pixels", "positive_pixels"]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in longs})
    n_valid = F.col("negative_pixels") + F.col("zero_pixels") + F.col("positive_pixels")
    out = out.withColumns({"duplicate_rows": F.col("tile_rows") - F.col("tiles"),
                           "valid_sum": F.when(n_valid > 0, F.col("valid_sum"))})
    return out.select("raster_id", "tile_rows", "tiles", "duplicate_rows", "null_tiles", "pixels",
                      "nodata_pixels", "nan_pixels", "negative_pixels", "zero_pixels",
                      "positive_pixels", "valid_sum")


def grid_of_nodata(cat: DataFrame) -> DataFrame:
    """raster_id and its nodata value as ``g_nodata``, broadcast after a size check."""
    return bounded_broadcast(cat.select("raster_id", F.col("nodata").alias("g_nodata")))


def raster_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of each raster's stored tiles and pixels (zeros for rasters without tiles)."""
    cat, tiles = _sources(spark, base_dir)
    return value_profile(rs.spread_tiles(tiles), cat)


def _pixels(spark: SparkSession, base_dir: str, ids=None, tile_filter=None) -> DataFrame:
    cat, tiles = _sources(spark, base_dir)
    if ids is not None:
        cat = rs.catalogue_ids(cat, ids)
        tiles = tiles.filter(F.col("raster_id").isin(list(ids)))
    if tile_filter is not None:
        tiles = tiles.filter(tile_filter)
    return rs.tile_pixels(rs.with_grid(rs.distinct_tiles(tiles), cat), cat)


def pixel_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored pixel with its position, centre lon/lat and masked value."""
    px = rs.pixel_centres(_pixels(spark, base_dir))
    return px.select("raster_id", "px_row", "px_col", "lon", "lat",
                     rs.masked(F.col("value"), F.col("g_nodata")).alias("value"))


def positive_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Populated pixels only: valid, negatives clamped to 0, and above 0."""
    px = _pixels(spark, base_dir)
    valid = rs.is_valid(F.col("value"), F.col("g_nodata"))
    clamped = F.greatest(F.col("value"), F.lit(0.0).cast("float"))
    return px.filter(valid & (clamped > 0)).select("raster_id", "px_row", "px_col",
                                                   clamped.alias("value"))


def _window_tiles(cat: DataFrame, ids, rows: tuple[int, int], cols: tuple[int, int]):
    """Tile-index filter for the tiles of ``ids`` that can hold the window's pixels.

    Built from the raster headers as constants, so Parquet row-group
    statistics on tile_row and tile_col skip tiles outside the window.
    """
    cond = None
    headers = rs.raster_headers(cat, ids)
    for i in ids:
        h = headers[i]
        term = ((F.col("raster_id") == i)
                & F.col("tile_row").between(rows[0] // h["tile_height"], rows[1] // h["tile_height"])
                & F.col("tile_col").between(cols[0] // h["tile_width"], cols[1] // h["tile_width"]))
        cond = term if cond is None else cond | term
    return cond


def window_pixels(spark: SparkSession, base_dir: str, ids=(POP_RASTER, OLD_FEMALES_RASTER),
                  rows=(100, 227), cols=(91900, 92139)) -> DataFrame:
    """One pixel rectangle (inclusive bounds) of the given rasters, masked."""
    cat = rs.read_catalogue(spark, base_dir)
    px = _pixels(spark, base_dir, ids, _window_tiles(cat, ids, rows, cols))
    inside = F.col("px_row").between(*rows) & F.col("px_col").between(*cols)
    return px.filter(inside).select("raster_id", "px_row", "px_col",
                                    rs.masked(F.col("value"), F.col("g_nodata")).alias("value"))


def window_totals(spark: SparkSession, base_dir: str,
                  ids=(POP_RASTER, OLD_FEMALES_RASTER, POP_2019_RASTER),
                  rows=(128, 255), cols=(92032, 92139)) -> DataFrame:
    """Valid pixel count and total of one window per listed raster, nodata masked."""
    cat = rs.read_catalogue(spark, base_dir)
    px = _pixels(spark, base_dir, ids, _window_tiles(cat, ids, rows, cols))
    inside = px.filter(F.col("px_row").between(*rows) & F.col("px_col").between(*cols))
    valid = rs.is_valid(F.col("value"), F.col("g_nodata"))
    sums = inside.groupBy("raster_id").agg(
        F.count_if(valid).alias("valid_pixels"),
        F.sum(F.when(valid, F.col("value").cast("double"))).alias("total"))
    listed = rs.catalogue_ids(cat, ids).select("raster_id")
    out = listed.join(sums, "raster_id", "left")
    return out.select("raster_id", F.coalesce(F.col("valid_pixels"), F.lit(0)).cast("bigint")
                      .alias("valid_pixels"), "total")


def _tiles_with_grid(spark: SparkSession, base_dir: str, ids=None) -> DataFrame:
    cat, tiles = _sources(spark, base_dir)
    if ids is not None:
        cat = rs.catalogue_ids(cat, ids)
        tiles = tiles.filter(F.col("raster_id").isin(list(ids)))
    return rs.with_grid(rs.spread_tiles(tiles), cat)


def block_sums(spark: SparkSession, base_dir: str, block: int = 128) -> DataFrame:
    """Valid pixel count and total per raster and block (NULL total when none valid)."""
    return grid.block_sums(_tiles_with_grid(spark, base_dir), block)


def multiscale_block_sums(spark: SparkSession, base_dir: str,
                          ids=(POP_RASTER, OLD_FEMALES_RASTER), sizes=(128, 256, 512)) -> DataFrame:
    """Block sums of the given rasters at several block sizes.

    The finest sums are computed from tiles once; a coarser size that is a
    multiple of the finest is rolled up from them.
    """
    sizes = sorted(sizes)
    base = grid.block_sums(_tiles_with_grid(spark, base_dir, ids), sizes[0]).checkpoint()
    parts = []
    for s in sizes:
        if s == sizes[0]:
            level = base
        elif s % sizes[0] == 0:
            level = grid.coarser_sums(base, s // sizes[0])
        else:
            level = grid.block_sums(_tiles_with_grid(spark, base_dir, ids), s)
        parts.append(level.select(F.lit(s).alias("block_size"), "raster_id", "block_row",
                                  "block_col", "valid_pixels", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_block_sums(spark: SparkSession, base_dir: str, layers: dict[str, int],
                     block: int = 128) -> DataFrame:
    """Block sums of several aligned rasters side by side, one column per layer.

    One aggregation with a conditional sum per layer stands in for a full
    outer join of the per-layer sums: a block present in any layer appears
    once, with NULL for layers that have no valid pixel there.
    """
    ids = list(layers.values())
    sums = grid.block_sums(_tiles_with_grid(spark, base_dir, ids), block)
    aggs = []
    for name, rid in layers.items():
        aggs.append(F.sum(F.when(F.col("raster_id") == rid, F.col("total"))).alias(name))
        aggs.append(F.sum(F.when(F.col("raster_id") == rid, F.col("valid_pixels"))).alias(f"__n_{name}"))
    wide = sums.groupBy("block_row", "block_col").agg(*aggs)
    return wide.withColumns({name: F.when(F.col(f"__n_{name}") > 0, F.col(name)) for name in layers})


def year_over_year_blocks(spark: SparkSession, base_dir: str, new_id: int = POP_RASTER,
                          old_id: int = POP_2019_RASTER, block: int = 128) -> DataFrame:
    """Per block: population sums of two years of one grid and their change."""
    require_aligned(rs.read_catalogue(spark, base_dir), [new_id, old_id])
    wide = layer_block_sums(spark, base_dir, {"pop_2020": new_id, "pop_2019": old_id}, block)
    wide = wide.filter(F.col("pop_2020").isNotNull() | F.col("pop_2019").isNotNull())
    return wide.select("block_row", "block_col", "pop_2020", "pop_2019",
                       (F.col("pop_2020") - F.col("pop_2019")).alias("change"))


def hotspot_block_trend(spark: SparkSession, base_dir: str, new_id: int = POP_RASTER,
                        old_id: int = POP_2019_RASTER, fraction: float = 0.75, block: int = 128) -> DataFrame:
    """Population hotspot blocks of two years of one grid: which appeared, stayed or faded.

    Per year, a block is a hotspot when log10(sum + 1) is strictly above
    ``fraction`` of that year's largest block value (a block without valid
    pixels counts as 0).  One row per block that is a hotspot in either
    year, at the clipped block centre, with both log values and a status:
    'both', 'new' (only the newer year) or 'faded' (only the older one).
    """
    cat = rs.read_catalogue(spark, base_dir)
    require_aligned(cat, [new_id, old_id])
    g = rs.raster_header(cat, new_id)
    wide = layer_block_sums(spark, base_dir, {"new": new_id, "old": old_id}, block)
    logged = wide.select("block_row", "block_col",
                         log_scale(F.coalesce(F.col("new"), F.lit(0.0))).alias("log_new"),
                         log_scale(F.coalesce(F.col("old"), F.lit(0.0))).alias("log_old")).checkpoint()
    top = logged.agg(F.struct(F.max("log_new").alias("new"), F.max("log_old").alias("old"))).scalar()
    hot_new = F.coalesce(F.col("log_new") > F.lit(fraction) * top["new"], F.lit(False))
    hot_old = F.coalesce(F.col("log_old") > F.lit(fraction) * top["old"], F.lit(False))
    w = F.least(F.lit(block), F.lit(g["width"]) - F.col("block_col") * block)
    h = F.least(F.lit(block), F.lit(g["height"]) - F.col("block_row") * block)
    lon = F.lit(g["origin_lon"]) + (F.col("block_col") * block + w / 2.0) * F.lit(g["pixel_width"])
    lat = F.lit(g["origin_lat"]) + (F.col("block_row") * block + h / 2.0) * F.lit(g["pixel_height"])
    status = F.when(hot_new & hot_old, "both").when(hot_new, "new").otherwise("faded")
    return logged.filter(hot_new | hot_old).select(
        "block_row", "block_col", lon.alias("lon"), lat.alias("lat"),
        F.col("log_new").alias("log_pop_new"), F.col("log_old").alias("log_pop_old"), status.alias("status"))


def block_points(spark: SparkSession, base_dir: str, pop_id: int = POP_RASTER,
                 old_id: int = OLD_FEMALES_RASTER, block: int = 128) -> DataFrame:
    """One point per non-empty block of two aligned layers, at the clipped block centre.

    Fails when the layers do not share one grid.  Columns: block_row,
    block_col, lon, lat, pop, old_females (NULL when a layer has no valid
    pixel in the block).  A block is kept when either sum is above 0.
    """
    cat = rs.read_catalogue(spark, base_dir)
    require_aligned(cat, [pop_id, old_id])
    g = rs.raster_header(cat, pop_id)
    wide = layer_block_sums(spark, base_dir, {"pop": pop_id, "old_females": old_id}, block)
    kept = drop_empty(wide, ["pop", "old_females"])
    w = F.least(F.lit(block), F.lit(g["width"]) - F.col("block_col") * block)
    h = F.least(F.lit(block), F.lit(g["height"]) - F.col("block_row") * block)
    lon = F.lit(g["origin_lon"]) + (F.col("block_col") * block + w / 2.0) * F.lit(g["pixel_width"])
    lat = F.lit(g["origin_lat"]) + (F.col("block_row") * block + h / 2.0) * F.lit(g["pixel_height"])
    return kept.select("block_row", "block_col", lon.alias("lon"), lat.alias("lat"), "pop", "old_females")


def raster_block_points(spark: SparkSession, base_dir: str, block: int = 128,
                        target: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Block points of the 2020 layers, published as Point Feature messages.

    Each point goes to the point topic as a GeoJSON Feature with its sums as
    text (a NULL sum as JSON null); each raster's metadata message goes to
    the metadata topic.
    """
    pts = block_points(spark, base_dir, block=block).checkpoint()
    folder = target or run_folder(spark, "raster_block_points")
    feature = export.point_feature(F.col("lon"), F.col("lat"), pts_src.MEASURES, stringify=True)
    publish(pts, POINT_TOPIC, folder, export.to_json_text(feature), kafka_servers=kafka_servers)
    cat = rs.catalogue_ids(rs.read_catalogue(spark, base_dir), [POP_RASTER, OLD_FEMALES_RASTER])
    msgs = metadata_messages(cat, block)
    publish(msgs, META_TOPIC, folder,
            F.to_json(F.struct("width", "height", "blockxsize", "blockysize", "bounds", "window_count")),
            key=F.col("raster_id"), kafka_servers=kafka_servers)
    return pts


def hotspot_blocks_from_tiles(spark: SparkSession, base_dir: str, fraction: float = 0.75,
                              block: int = 128) -> DataFrame:
    """Blocks high in both 2020 layers on a log scale, straight from the tiles."""
    # One row per block, saved once: the maxima and the filter both read it
    # instead of summing the tiles twice.
    pts = block_points(spark, base_dir, block=block).checkpoint()
    filled = pts.fillna(0.0, subset=["pop", "old_females"])
    logged = measures.log_measures(filled, ["pop", "old_females"])
    return measures.above_fraction_of_max(logged, ["pop", "old_females"], fraction)


def block_subdivision(spark: SparkSession, base_dir: str, raster_id: int = POP_RASTER,
                      block: int = 128, parts: int = 16) -> DataFrame:
    """Each block of a raster holding a stored pixel, split into sqrt(parts)^2 sub-windows."""
    cat = rs.read_catalogue(spark, base_dir)
    g = rs.raster_header(cat, raster_id)
    t = _tiles_with_grid(spark, base_dir, [raster_id])
    windows = grid.touched_blocks(t, block).select(
        "block_row", "block_col",
        (F.col("block_col") * block).cast("int").alias("col_off"),
        (F.col("block_row") * block).cast("int").alias("row_off"),
        F.least(F.lit(block), F.lit(g["width"]) - F.col("block_col") * block).cast("int").alias("width"),
        F.least(F.lit(block), F.lit(g["height"]) - F.col("block_row") * block).cast("int").alias("height"),
        F.lit(block).alias("block_size"))
    return grid.subdivide(windows, parts)


def raster_cells(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Every raster retiled into numbered size x size cells of masked pixels."""
    cat, tiles = _sources(spark, base_dir)
    return grid.retile(rs.with_grid(rs.distinct_tiles(tiles), cat), size)


def point_raster_sample(spark: SparkSession, base_dir: str, raster_id: int = POP_RASTER) -> DataFrame:
    """For every stored point: the raster pixel that contains it and its masked value.

    Points find their tile by an equi-join on the tile index, so no pixel is
    exploded; copies of a tile give the same value and are folded by doc_id.
    """
    cat = rs.read_catalogue(spark, base_dir)
    g = rs.raster_header(cat, raster_id)
    docs = pts_src.read_point_docs(spark, base_dir)
    lon, lat = pts_src.coordinate(docs, 0), pts_src.coordinate(docs, 1)
    pc = F.floor((lon - F.lit(g["origin_lon"])) / F.lit(g["pixel_width"]))
    pr = F.floor((lat - F.lit(g["origin_lat"])) / F.lit(g["pixel_height"]))
    inside = pc.between(0, g["width"] - 1) & pr.between(0, g["height"] - 1)
    points = docs.select("doc_id", F.when(inside, pr).cast("int").alias("px_row"),
                         F.when(inside, pc).cast("int").alias("px_col"))
    points = points.withColumns({
        "tile_row": F.floor(F.col("px_row") / g["tile_height"]).cast("int"),
        "tile_col": F.floor(F.col("px_col") / g["tile_width"]).cast("int")})
    tiles = rs.read_tiles(spark, base_dir).filter(F.col("raster_id") == raster_id).select(
        "tile_row", "tile_col", F.col("width").alias("t_width"), "pixel_values")
    # Only tiles that hold a point move on: the needed tile keys (at most one
    # per point) filter the tile scan first, broadcast when few enough.
    needed = points.select("tile_row", "tile_col").filter(F.col("tile_row").isNotNull()).distinct()
    tiles = tiles.join(bounded_broadcast(needed), ["tile_row", "tile_col"], "left_semi")
    joined = points.join(tiles, ["tile_row", "tile_col"], "left")
    r = F.col("px_row") - F.col("tile_row") * g["tile_height"]
    c = F.col("px_col") - F.col("tile_col") * g["tile_width"]
    idx = r * F.col("t_width") + c
    raw = F.when((c < F.col("t_width")) & (idx < F.size("pixel_values")),
                 F.get(F.col("pixel_values"), idx))
    value = rs.masked(raw, F.lit(g["nodata"]).cast("double"))
    picked = joined.select("doc_id", "px_row", "px_col", value.alias("value"))
    return picked.groupBy("doc_id").agg(F.first("px_row").alias("px_row"), F.first("px_col").alias("px_col"),
                                        F.max("value").alias("value"))


def ingest_reconciliation(spark: SparkSession, base_dir: str, block: int = 128) -> DataFrame:
    """Which block centres are missing from the store, and which stored points match no block."""
    blocks = block_points(spark, base_dir, block=block).select(
        "lon", "lat", F.col("pop").alias("raster_pop"), F.lit(True).alias("__raster"))
    docs = pts_src.read_point_docs(spark, base_dir)
    store = pts_src.located_points(docs, extra=(pts_src.measure_text("pop").alias("pop_text"),))
    store = store.groupBy("lon", "lat").agg(
        F.count(F.lit(1)).alias("store_docs"), F.max(lenient_number(F.col("pop_text"))).alias("store_pop"))
    both = blocks.join(store, ["lon", "lat"], "full")
    status = (F.when(F.col("__raster").isNotNull() & F.col("store_docs").isNotNull(), "both")
              .when(F.col("__raster").isNotNull(), "raster_only").otherwise("store_only"))
    return both.select("lon", "lat", status.alias("status"),
                       F.coalesce(F.col("store_docs"), F.lit(0)).cast("bigint").alias("store_docs"),
                       "raster_pop", "store_pop")


# Reference SQL (DuckDB, tables as views by name).  ``_PIXELS`` explodes
# distinct stored tiles into pixels with the element-to-pixel rule above;
# ``mv`` is the value with NaN and nodata masked.
_PIXELS = """
t AS (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM raster_tiles
      WHERE pixel_values IS NOT NULL),
u AS (SELECT raster_id, tile_row, tile_col, width,
             unnest(generate_series(0, len(pixel_values) - 1)) AS i, unnest(pixel_values) AS v FROM t),
px AS (SELECT u.raster_id, CAST(u.tile_row * r.tile_height + i // u.width AS INTEGER) AS px_row,
              CAST(u.tile_col * r.tile_width + i % u.width AS INTEGER) AS px_col, v,
              CASE WHEN isnan(v) OR CAST(v AS DOUBLE) = r.nodata THEN NULL ELSE v END AS mv
       FROM u JOIN rasters r USING (raster_id))
"""

BLOCK_SUMS_SQL = f"""
WITH {_PIXELS}
SELECT raster_id, CAST(px_row // 128 AS INTEGER) AS block_row, CAST(px_col // 128 AS INTEGER) AS block_col,
       COUNT(mv) AS valid_pixels, SUM(CAST(mv AS DOUBLE)) AS total
FROM px GROUP BY ALL
"""

MULTISCALE_BLOCK_SUMS_SQL = f"""
WITH {_PIXELS}, s AS (SELECT unnest([128, 256, 512]) AS block_size)
SELECT CAST(block_size AS INTEGER) AS block_size, raster_id, CAST(px_row // block_size AS INTEGER) AS block_row,
       CAST(px_col // block_size AS INTEGER) AS block_col, COUNT(mv) AS valid_pixels,
       SUM(CAST(mv AS DOUBLE)) AS total
FROM px, s WHERE raster_id IN (101, 102) GROUP BY ALL
"""

WINDOW_TOTALS_SQL = f"""
WITH {_PIXELS},
w AS (SELECT raster_id, COUNT(mv) AS valid_pixels, SUM(CAST(mv AS DOUBLE)) AS total FROM px
      WHERE px_row BETWEEN 128 AND 255 AND px_col BETWEEN 92032 AND 92139 GROUP BY raster_id)
SELECT r.raster_id, COALESCE(w.valid_pixels, 0) AS valid_pixels, w.total
FROM rasters r LEFT JOIN w USING (raster_id) WHERE r.raster_id IN (101, 102, 103)
"""

WINDOW_PIXELS_SQL = f"""
WITH {_PIXELS}
SELECT raster_id, px_row, px_col, mv AS value FROM px
WHERE raster_id IN (101, 102) AND px_row BETWEEN 100 AND 227 AND px_col BETWEEN 91900 AND 92139
"""

PIXEL_SCAN_SQL = f"""
WITH {_PIXELS}
SELECT px.raster_id, px_row, px_col, r.origin_lon + (px_col + 0.5) * r.pixel_width AS lon,
       r.origin_lat + (px_row + 0.5) * r.pixel_height AS lat, mv AS value
FROM px JOIN rasters r USING (raster_id)
"""

POSITIVE_PIXELS_SQL = f"""
WITH {_PIXELS}
SELECT raster_id, px_row, px_col, GREATEST(mv, 0) AS value FROM px WHERE mv IS NOT NULL AND mv > 0
"""

_BLOCK_LAYERS = f"""
WITH {_PIXELS},
b AS (SELECT CAST(px_row // 128 AS INTEGER) AS block_row, CAST(px_col // 128 AS INTEGER) AS block_col,
             SUM(CASE WHEN raster_id = {{a}} THEN CAST(mv AS DOUBLE) END) AS x,
             SUM(CASE WHEN raster_id = {{b}} THEN CAST(mv AS DOUBLE) END) AS y
      FROM px WHERE raster_id IN ({{a}}, {{b}}) GROUP BY ALL)
"""

YEAR_OVER_YEAR_BLOCKS_SQL = _BLOCK_LAYERS.format(a=101, b=103) + """
SELECT block_row, block_col, x AS pop_2020, y AS pop_2019, x - y AS change FROM b
WHERE x IS NOT NULL OR y IS NOT NULL
"""

RASTER_BLOCK_POINTS_SQL = _BLOCK_LAYERS.format(a=101, b=102) + """
SELECT block_row, block_col,
       r.origin_lon + (128 * block_col + LEAST(128, r.width - 128 * block_col) / 2.0) * r.pixel_width AS lon,
       r.origin_lat + (128 * block_row + LEAST(128, r.height - 128 * block_row) / 2.0) * r.pixel_height AS lat,
       x AS pop, y AS old_females
FROM b, (SELECT * FROM rasters WHERE raster_id = 101) r
WHERE COALESCE(x, 0) > 0 OR COALESCE(y, 0) > 0
"""

HOTSPOT_BLOCKS_FROM_TILES_SQL = f"""
WITH k AS ({RASTER_BLOCK_POINTS_SQL}),
l AS (SELECT block_row, block_col, lon, lat,
             CASE WHEN COALESCE(pop, 0) + 1 > 0 THEN LOG10(COALESCE(pop, 0) + 1) END AS p,
             CASE WHEN COALESCE(old_females, 0) + 1 > 0 THEN LOG10(COALESCE(old_females, 0) + 1) END AS q
      FROM k)
SELECT block_row, block_col, lon, lat, p AS pop, q AS old_females FROM l
WHERE p > 0.75 * (SELECT MAX(p) FROM l) AND q > 0.75 * (SELECT MAX(q) FROM l)
"""

RASTER_CATALOGUE_SQL = """
WITH s AS (SELECT raster_id, COUNT(*) AS n FROM
           (SELECT DISTINCT raster_id, band, tile_row, tile_col FROM raster_tiles) GROUP BY raster_id)
SELECT r.raster_id, width, height, tile_width, tile_height, origin_lon AS "left",
       origin_lat + height * pixel_height AS bottom, origin_lon + width * pixel_width AS "right",
       origin_lat AS top, crs, nodata,
       CAST(CEIL(width / tile_width) * CEIL(height / tile_height) AS BIGINT) AS tile_count,
       COALESCE(s.n, 0) AS tiles_stored,
       COALESCE(s.n, 0) / (CEIL(width / tile_width) * CEIL(height / tile_height)) AS coverage
FROM rasters r LEFT JOIN s USING (raster_id)
"""

RASTER_METADATA_MESSAGES_SQL = """
SELECT raster_id, width, height, 128 AS blockxsize, 128 AS blockysize,
       [origin_lon, origin_lat + height * pixel_height, origin_lon + width * pixel_width, origin_lat] AS bounds,
       CAST(CEIL(width / 128) * CEIL(height / 128) AS BIGINT) AS window_count
FROM rasters
"""

BLOCK_WINDOWS_SQL = """
WITH rb AS (SELECT raster_id, width, height, CAST(CEIL(width / 128) AS BIGINT) AS nc,
                   unnest(generate_series(0, CAST(CEIL(height / 128) AS BIGINT) - 1)) AS block_row FROM rasters),
cb AS (SELECT *, unnest(generate_series(0, nc - 1)) AS block_col FROM rb)
SELECT raster_id, CAST(block_row AS INTEGER) AS block_row, CAST(block_col AS INTEGER) AS block_col,
       block_row * nc + block_col AS window_index, CAST(128 * block_col AS INTEGER) AS col_off,
       CAST(128 * block_row AS INTEGER) AS row_off, CAST(LEAST(128, width - 128 * block_col) AS INTEGER) AS width,
       CAST(LEAST(128, height - 128 * block_row) AS INTEGER) AS height
FROM cb
"""

LAYER_ALIGNMENT_CHECK_SQL = """
SELECT a.raster_id AS raster_a, b.raster_id AS raster_b,
       COALESCE(a.width = b.width AND a.height = b.height AND a.origin_lon = b.origin_lon
                AND a.origin_lat = b.origin_lat AND a.pixel_width = b.pixel_width
                AND a.pixel_height = b.pixel_height AND a.crs = b.crs, FALSE) AS aligned
FROM rasters a JOIN rasters b ON a.raster_id < b.raster_id
"""

MASKED_TILES_SQL = """
SELECT t.raster_id, band, tile_row, tile_col, t.width, t.height,
       list_transform(pixel_values, lambda x: CASE WHEN isnan(x) OR CAST(x AS DOUBLE) = r.nodata THEN NULL ELSE x END)
         AS pixel_values
FROM (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM raster_tiles) t
JOIN rasters r USING (raster_id)
"""

RASTER_VALUE_PROFILE_SQL = f"""
WITH {_PIXELS},
c AS (SELECT raster_id, COUNT(*) AS tile_rows FROM raster_tiles GROUP BY raster_id),
d AS (SELECT raster_id, COUNT(*) AS tiles, COUNT(*) FILTER (WHERE pixel_values IS NULL) AS null_tiles,
             SUM(COALESCE(len(pixel_values), 0)) AS pixels
      FROM (SELECT DISTINCT ON (raster_id, band, tile_row, tile_col) * FROM raster_tiles) GROUP BY raster_id),
p AS (SELECT px.raster_id,
             COUNT(*) FILTER (WHERE NOT isnan(v) AND CAST(v AS DOUBLE) = r.nodata) AS nodata_pixels,
             COUNT(*) FILTER (WHERE isnan(v)) AS nan_pixels,
             COUNT(*) FILTER (WHERE mv < 0) AS negative_pixels, COUNT(*) FILTER (WHERE mv = 0) AS zero_pixels,
             COUNT(*) FILTER (WHERE mv > 0) AS positive_pixels, SUM(CAST(mv AS DOUBLE)) AS valid_sum
      FROM px JOIN rasters r USING (raster_id) GROUP BY px.raster_id)
SELECT r.raster_id, COALESCE(tile_rows, 0) AS tile_rows, COALESCE(tiles, 0) AS tiles,
       COALESCE(tile_rows, 0) - COALESCE(tiles, 0) AS duplicate_rows, COALESCE(null_tiles, 0) AS null_tiles,
       CAST(COALESCE(pixels, 0) AS BIGINT) AS pixels, COALESCE(nodata_pixels, 0) AS nodata_pixels,
       COALESCE(nan_pixels, 0) AS nan_pixels, COALESCE(negative_pixels, 0) AS negative_pixels,
       COALESCE(zero_pixels, 0) AS zero_pixels, COALESCE(positive_pixels, 0) AS positive_pixels, valid_sum
FROM rasters r LEFT JOIN c USING (raster_id) LEFT JOIN d USING (raster_id) LEFT JOIN p USING (raster_id)
"""

BLOCK_SUBDIVISION_SQL = f"""
WITH {_PIXELS},
b AS (SELECT DISTINCT CAST(px_row // 128 AS INTEGER) AS block_row, CAST(px_col // 128 AS INTEGER) AS block_col
      FROM px WHERE raster_id = 101),
g AS (SELECT * FROM rasters WHERE raster_id = 101),
w AS (SELECT block_row, block_col, 128 * block_col AS c0, 128 * block_row AS r0,
             128 * block_col + LEAST(128, g.width - 128 * block_col) AS c1,
             128 * block_row + LEAST(128, g.height - 128 * block_row) AS r1 FROM b, g),
s AS (SELECT unnest([0, 1, 2, 3]) AS k)
SELECT block_row, block_col, CAST(sr.k AS INTEGER) AS sub_row, CAST(sc.k AS INTEGER) AS sub_col,
       CAST(c0 + 32 * sc.k AS INTEGER) AS col_off, CAST(r0 + 32 * sr.k AS INTEGER) AS row_off,
       CAST(LEAST(32, c1 - (c0 + 32 * sc.k)) AS INTEGER) AS width,
       CAST(LEAST(32, r1 - (r0 + 32 * sr.k)) AS INTEGER) AS height
FROM w, s sr, s sc
WHERE c1 - (c0 + 32 * sc.k) > 0 AND r1 - (r0 + 32 * sr.k) > 0
"""

TILE_VALIDATION_SQL = """
WITH k AS (SELECT raster_id, band, tile_row, tile_col, COUNT(*) AS copies,
                  COUNT(DISTINCT hash(width, height, pixel_values, pixel_values IS NULL)) > 1 AS conflict,
                  any_value(width) AS width, any_value(height) AS height,
                  bool_or(pixel_values IS NULL) AS is_null, any_value(len(pixel_values)) AS n
           FROM raster_tiles GROUP BY ALL)
SELECT k.raster_id, band, tile_row, tile_col, copies,
       CASE WHEN conflict THEN 'conflict'
            WHEN r.raster_id IS NULL THEN 'unknown_raster'
            WHEN tile_row < 0 OR tile_col < 0 OR tile_row >= CEIL(r.height / r.tile_height)
                 OR tile_col >= CEIL(r.width / r.tile_width) THEN 'out_of_grid'
            WHEN k.width <> LEAST(r.tile_width, r.width - tile_col * r.tile_width)
                 OR k.height <> LEAST(r.tile_height, r.height - tile_row * r.tile_height) THEN 'bad_size'
            WHEN is_null THEN 'null_values'
            WHEN n <> k.width * k.height THEN 'bad_length'
            ELSE 'ok' END AS status
FROM k LEFT JOIN rasters r USING (raster_id)
"""

POINT_RASTER_SAMPLE_SQL = f"""
WITH {_PIXELS},
g AS (SELECT * FROM rasters WHERE raster_id = 101),
p AS (SELECT doc_id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat FROM point_docs),
q AS (SELECT doc_id, CAST(FLOOR((lon - g.origin_lon) / g.pixel_width) AS BIGINT) AS c,
             CAST(FLOOR((lat - g.origin_lat) / g.pixel_height) AS BIGINT) AS r, g.width, g.height FROM p, g),
k AS (SELECT doc_id, CASE WHEN c BETWEEN 0 AND width - 1 AND r BETWEEN 0 AND height - 1 THEN r END AS px_row,
             CASE WHEN c BETWEEN 0 AND width - 1 AND r BETWEEN 0 AND height - 1 THEN c END AS px_col FROM q)
SELECT doc_id, CAST(k.px_row AS INTEGER) AS px_row, CAST(k.px_col AS INTEGER) AS px_col, px.mv AS value
FROM k LEFT JOIN (SELECT * FROM px WHERE raster_id = 101) px
  ON px.px_row = k.px_row AND px.px_col = k.px_col
"""

INGEST_RECONCILIATION_SQL = f"""
WITH k AS ({RASTER_BLOCK_POINTS_SQL}),
s AS (SELECT geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat, COUNT(*) AS store_docs,
             MAX(CASE WHEN isfinite(TRY_CAST(regexp_extract(properties.pop,
                   '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE))
                 THEN TRY_CAST(regexp_extract(properties.pop,
                   '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE) END) AS store_pop
      FROM point_docs
      WHERE len(geometry.coordinates) >= 2 AND geometry.coordinates[1] IS NOT NULL
        AND geometry.coordinates[2] IS NOT NULL
      GROUP BY 1, 2)
SELECT COALESCE(k.lon, s.lon) AS lon, COALESCE(k.lat, s.lat) AS lat,
       CASE WHEN k.lon IS NOT NULL AND s.lon IS NOT NULL THEN 'both'
            WHEN k.lon IS NOT NULL THEN 'raster_only' ELSE 'store_only' END AS status,
       COALESCE(s.store_docs, 0) AS store_docs, k.pop AS raster_pop, s.store_pop
FROM k FULL OUTER JOIN s ON k.lon = s.lon AND k.lat = s.lat
"""

RASTER_CELLS_SQL = f"""
WITH {_PIXELS},
c AS (SELECT px.raster_id, CAST(px_row // 100 AS INTEGER) AS cell_row, CAST(px_col // 100 AS INTEGER) AS cell_col,
             px_row, px_col, mv, r.width AS rw, r.height AS rh
      FROM px JOIN rasters r USING (raster_id)),
d AS (SELECT DISTINCT raster_id, cell_row, cell_col,
             CAST(LEAST(100, rw - 100 * cell_col) AS INTEGER) AS width,
             CAST(LEAST(100, rh - 100 * cell_row) AS INTEGER) AS height FROM c),
g AS (SELECT d.*, unnest(generate_series(0, width * height - 1)) AS pos FROM d),
v AS (SELECT raster_id, cell_row, cell_col, (px_row - 100 * cell_row) * CAST(LEAST(100, rw - 100 * cell_col) AS INTEGER)
             + (px_col - 100 * cell_col) AS pos, mv FROM c)
SELECT g.raster_id, g.cell_row, g.cell_col, g.width, g.height, list(v.mv ORDER BY g.pos) AS pixel_values
FROM g LEFT JOIN v USING (raster_id, cell_row, cell_col, pos)
GROUP BY g.raster_id, g.cell_row, g.cell_col, g.width, g.height
"""

HOTSPOT_BLOCK_TREND_SQL = _BLOCK_LAYERS.format(a=101, b=103) + """,
l AS (SELECT block_row, block_col,
             CASE WHEN COALESCE(x, 0) + 1 > 0 THEN LOG10(COALESCE(x, 0) + 1) END AS n,
             CASE WHEN COALESCE(y, 0) + 1 > 0 THEN LOG10(COALESCE(y, 0) + 1) END AS o FROM b),
m AS (SELECT MAX(n) AS mn, MAX(o) AS mo FROM l),
r AS (SELECT * FROM rasters WHERE raster_id = 101)
SELECT block_row, block_col,
       r.origin_lon + (128 * block_col + LEAST(128, r.width - 128 * block_col) / 2.0) * r.pixel_width AS lon,
       r.origin_lat + (128 * block_row + LEAST(128, r.height - 128 * block_row) / 2.0) * r.pixel_height AS lat,
       n AS log_pop_new, o AS log_pop_old,
       CASE WHEN n > 0.75 * mn AND o > 0.75 * mo THEN 'both' WHEN n > 0.75 * mn THEN 'new' ELSE 'faded' END AS status
FROM l, m, r
WHERE COALESCE(n > 0.75 * mn, FALSE) OR COALESCE(o > 0.75 * mo, FALSE)
"""
