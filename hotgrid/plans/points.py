"""Analyses of the stored point collection.

Each job takes the SparkSession and the folder that holds the tables and
returns a DataFrame.  Parameters default to the values the original
analyses used (fraction 0.75, k = 15 and 7 kept clusters, a five-point box
preview, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cluster, export, measures, spatial
from hotgrid.functions.numbers import log_scale
from hotgrid.session import run_folder
from hotgrid.sources.points import (MEASURES, flatten_points, has_location, located_points, measure_text,
                                    parsed_points, read_point_docs)
from hotgrid.sources.raster import raster_header, read_catalogue


def flat_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document as numeric doc_id, lon, lat, pop, old_females (0 if unreadable)."""
    return flatten_points(read_point_docs(spark, base_dir))


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column (lon, lat, pop, old_females): documents with a missing value, and all."""
    parsed = parsed_points(read_point_docs(spark, base_dir))
    return measures.missing_counts(parsed, ["lon", "lat", *MEASURES])


def global_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lon and lat, the maximum of each measure and the number of documents."""
    return measures.summarize(flatten_points(read_point_docs(spark, base_dir)), MEASURES)


def log_intensity(points: DataFrame, measure: str = "pop", out: str = "intensity") -> DataFrame:
    """log10(measure + 1) min-max scaled over all rows: the map colour value."""
    logged = points.withColumn(out, log_scale(F.col(measure)))
    return measures.min_max_scale(logged, [out])


def log_intensity_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored point with its map colour value from log-scaled pop."""
    pts = flatten_points(read_point_docs(spark, base_dir))
    return log_intensity(pts).select("doc_id", "lon", "lat", "intensity")


def min_max_scaled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both measures of all stored points scaled to [0, 1], rounded to 3 decimals."""
    pts = flatten_points(read_point_docs(spark, base_dir))
    return measures.min_max_scale(pts, list(MEASURES), digits=3).select(
        "doc_id", "lon", "lat", *MEASURES)


def threshold_points(points: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Points whose log10(x + 1) is strictly above ``fraction`` of its maximum in every measure.

    The measures of the result stay in log units.
    """
    logged = measures.log_measures(points, MEASURES)
    return measures.above_fraction_of_max(logged, MEASURES, fraction)


def threshold_hotspots(spark: SparkSession, base_dir: str, fraction: float = 0.75,
                       export_to: str | None = None) -> DataFrame:
    """Stored points high in both measures on a log scale, exported as GeoJSON.

    The kept rows are written as one FeatureCollection of Point features with
    numeric (log) measures, under ``export_to`` or a new run folder.
    """
    # Saved once: the export and the returned rows read the same result.
    hot = threshold_points(flatten_points(read_point_docs(spark, base_dir)), fraction).select(
        "doc_id", "lon", "lat", *MEASURES).checkpoint()
    target = export_to or f"{run_folder(spark, 'threshold_hotspots')}/hotspots.geojson"
    feats = hot.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), MEASURES))
    export.write_feature_collection(spark, feats, "feature", ["lon", "lat", *MEASURES, "doc_id"], target)
    return hot


def hotspot_collection(hot: DataFrame) -> DataFrame:
    """The hotspots as one FeatureCollection row, features sorted by lon, lat, pop, old_females."""
    feats = hot.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), MEASURES))
    return export.feature_collection(feats, "feature", ["lon", "lat", *MEASURES])


def hotspot_feature_collection(spark: SparkSession, base_dir: str, fraction: float = 0.75,
                               export_to: str | None = None) -> DataFrame:
    """The threshold hotspots as one GeoJSON FeatureCollection, also written as a file."""
    hot = threshold_points(flatten_points(read_point_docs(spark, base_dir)), fraction).checkpoint()
    target = export_to or f"{run_folder(spark, 'hotspot_feature_collection')}/hotspots.geojson"
    feats = hot.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), MEASURES))
    export.write_feature_collection(spark, feats, "feature", ["lon", "lat", *MEASURES], target)
    return hotspot_collection(hot)


def top_ten_points(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored points with the highest pop, ties by doc_id, ranked."""
    pts = flatten_points(read_point_docs(spark, base_dir))
    ranked = measures.top_n(pts, n, [F.col("pop").desc(), F.col("doc_id")])
    return ranked.select("rank", "doc_id", "lon", "lat", "pop")


# Box of the original lookup example, corners as [lon, lat] in the given order.
BOX_CORNER_A = (180.0, 84.0)
BOX_CORNER_B = (179.0, 83.0)


def box_lookup(spark: SparkSession, base_dir: str, corner_a=BOX_CORNER_A,
               corner_b=BOX_CORNER_B) -> DataFrame:
    """Stored points inside a planar lon/lat box (corners in any order, edges in)."""
    pts = located_points(read_point_docs(spark, base_dir))
    return spatial.within_box(pts, corner_a, corner_b).select("doc_id", "lon", "lat")


def box_preview(spark: SparkSession, base_dir: str, corner_a=BOX_CORNER_A,
                corner_b=BOX_CORNER_B, n: int = 5) -> DataFrame:
    """The first ``n`` points of the box lookup ordered by lon, lat, doc_id."""
    pts = located_points(read_point_docs(spark, base_dir))
    inside = spatial.within_box(pts, corner_a, corner_b)
    return measures.top_n(inside, n, [F.col("lon"), F.col("lat"), F.col("doc_id")]).select(
        "rank", "doc_id", "lon", "lat")


def nearest_points(spark: SparkSession, base_dir: str, lon: float = -179.95, lat: float = 83.3,
                   k: int = 5) -> DataFrame:
    """The ``k`` stored points nearest to (lon, lat) on the sphere, nearest first."""
    pts = located_points(read_point_docs(spark, base_dir))
    return spatial.nearest(pts, lon, lat, k).select("rank", "doc_id", "lon", "lat", "distance_m")


def duplicate_location_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places holding more than one stored document, with their sorted doc_ids."""
    pts = located_points(read_point_docs(spark, base_dir))
    grouped = pts.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n_docs"),
                                           F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return grouped.filter(F.col("n_docs") >= 2)


def spatial_layout_write(spark: SparkSession, base_dir: str, cell_deg: float = 1.0,
                         target: str | None = None) -> DataFrame:
    """Rewrite located points by whole-degree cells and read the layout back.

    Documents without a location are written to a separate ``unlocated``
    folder beside the layout, as the report of what was left out.
    """
    docs = read_point_docs(spark, base_dir)
    folder = target or run_folder(spark, "spatial_layout")
    located = located_points(docs, extra=(measure_text("pop").alias("pop"),
                                          measure_text("old_females").alias("old_females")))
    spatial.write_spatial(located, f"{folder}/points", cell_deg)
    docs.filter(~has_location()).select("doc_id").write.mode("errorifexists").parquet(
        f"{folder}/unlocated")
    back = spark.read.parquet(f"{folder}/points")
    return back.select("doc_id", "lon", "lat", F.col("cell_x").cast("int"),
                       F.col("cell_y").cast("int"), "pop", "old_females")


def nearest_hotspot_distance(spark: SparkSession, base_dir: str, fraction: float = 0.75) -> DataFrame:
    """Every located point with its nearest threshold hotspot and the distance to it."""
    docs = read_point_docs(spark, base_dir)
    hot = threshold_points(flatten_points(docs), fraction).select("doc_id", "lon", "lat")
    pts = located_points(docs)
    near = spatial.nearest_join(pts, hot, id_col="doc_id", out_id="hotspot_doc_id")
    return pts.join(near, ["lon", "lat"], "left").select("doc_id", "hotspot_doc_id", "distance_m")


def point_grid_check(spark: SparkSession, base_dir: str, raster_id: int = 101,
                     block: int = 128) -> DataFrame:
    """Whether each located point sits exactly on a block-window centre of a raster grid.

    The raster's header is read once and enters the plan as constants.
    """
    pts = located_points(read_point_docs(spark, base_dir))
    g = raster_header(read_catalogue(spark, base_dir), raster_id)
    ox, oy = F.lit(g["origin_lon"]), F.lit(g["origin_lat"])
    dx, dy = F.lit(g["pixel_width"]), F.lit(g["pixel_height"])
    bcol = F.floor((F.col("lon") - ox) / (dx * block)).cast("int")
    brow = F.floor((F.col("lat") - oy) / (dy * block)).cast("int")
    pts = pts.withColumns({"block_col": bcol, "block_row": brow})
    inside = ((F.col("block_col") >= 0) & (F.col("block_row") >= 0)
              & (F.col("block_col") * block < g["width"]) & (F.col("block_row") * block < g["height"]))
    w = F.least(F.lit(block), F.lit(g["width"]) - F.col("block_col") * block)
    h = F.least(F.lit(block), F.lit(g["height"]) - F.col("block_row") * block)
    clon = ox + (F.col("block_col") * block + w / 2.0) * dx
    clat = oy + (F.col("block_row") * block + h / 2.0) * dy
    on_centre = F.coalesce(inside & (F.col("lon") == clon) & (F.col("lat") == clat), F.lit(False))
    return pts.select("doc_id", "block_row", "block_col", on_centre.alias("on_centre"))


CLUSTER_FEATURES = ("lon", "lat", "pop", "old_females")
FEATURE_SETS = {
    "lon_lat_pop_old_females": ("lon", "lat", "pop", "old_females"),
    "lon_lat_pop": ("lon", "lat", "pop"),
    "lon_lat_old_females": ("lon", "lat", "old_females"),
}


def kmeans_centres(spark: SparkSession, base_dir: str, k: int = 15, seed: int = 1) -> DataFrame:
    """Centres of k-means on unscaled (lon, lat, pop, old_females) of all stored points."""
    pts = flatten_points(read_point_docs(spark, base_dir))
    model, _ = cluster.fit_kmeans(pts.select("doc_id", *CLUSTER_FEATURES), CLUSTER_FEATURES, k, seed)
    return cluster.cluster_centres(model, CLUSTER_FEATURES)


def cluster_hotspots(spark: SparkSession, base_dir: str, k: int = 15, n: int = 7, seed: int = 1,
                     results_path: str | None = None) -> DataFrame:
    """The main analysis: points of the 7 most populous of 15 clusters, scaled to [0, 1].

    The result features (numeric measures, no document id) are appended to
    the results table under ``results_path`` (a new run folder by default).
    """
    pts = flatten_points(read_point_docs(spark, base_dir))
    hot = cluster.cluster_hotspots(pts, CLUSTER_FEATURES, "pop", k, n, seed)
    hot = hot.checkpoint()
    target = results_path or f"{run_folder(spark, 'cluster_hotspots')}/results"
    export.write_features(hot.select(export.point_feature(F.col("lon"), F.col("lat"), MEASURES)
                                     .alias("f")).select("f.*"), target)
    return hot


def cluster_hotspot_variants(spark: SparkSession, base_dir: str, k: int = 15, n: int = 7,
                             seed: int = 1) -> DataFrame:
    """The cluster analysis on three feature sets, all results in one table.

    Columns: variant, doc_id, lon, lat, pop, old_females (NULL for a measure
    the variant does not use), cluster.  The points are read and flattened
    once and reused by the three fits.
    """
    pts = flatten_points(read_point_docs(spark, base_dir)).checkpoint()
    out = None
    for name, feats in FEATURE_SETS.items():
        rank_by = feats[2]
        hot = cluster.cluster_hotspots(pts, feats, rank_by, k, n, seed)
        for m in MEASURES:
            if m not in hot.columns:
                hot = hot.withColumn(m, F.lit(None).cast("double"))
        hot = hot.select(F.lit(name).alias("variant"), "doc_id", "lon", "lat", *MEASURES, "cluster")
        out = hot if out is None else out.unionByName(hot)
    return out


# Reference SQL (DuckDB, tables as views by name) for the flattening rules
# above: a measure is trimmed decimal or exponent text; anything else is 0.
_NUM = r"""COALESCE(CASE WHEN isfinite(TRY_CAST(regexp_extract({x}, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
  THEN TRY_CAST(regexp_extract({x}, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END, 0.0)"""

FLAT_POINTS_SQL = f"""
SELECT doc_id,
       COALESCE(geometry.coordinates[1], 0.0) AS lon,
       COALESCE(geometry.coordinates[2], 0.0) AS lat,
       {_NUM.format(x="properties.pop")} AS pop,
       {_NUM.format(x="properties.old_females")} AS old_females
FROM point_docs
"""

GLOBAL_SUMMARY_SQL = f"""
SELECT AVG(lon) AS lon_mean, AVG(lat) AS lat_mean, MAX(pop) AS pop_max,
       MAX(old_females) AS old_females_max, COUNT(*) AS n_points
FROM ({FLAT_POINTS_SQL}) f
"""

THRESHOLD_HOTSPOTS_SQL = f"""
WITH f AS ({FLAT_POINTS_SQL}),
l AS (SELECT doc_id, lon, lat,
             CASE WHEN pop + 1 > 0 THEN LOG10(pop + 1) END AS p,
             CASE WHEN old_females + 1 > 0 THEN LOG10(old_females + 1) END AS q FROM f)
SELECT doc_id, lon, lat, p AS pop, q AS old_females FROM l
WHERE p > 0.75 * (SELECT MAX(p) FROM l) AND q > 0.75 * (SELECT MAX(q) FROM l)
"""

MIN_MAX_SCALED_POINTS_SQL = f"""
WITH f AS ({FLAT_POINTS_SQL}),
s AS (SELECT MIN(pop) a, MAX(pop) b, MIN(old_females) c, MAX(old_females) d FROM f)
SELECT doc_id, lon, lat,
       ROUND(CASE WHEN b = a THEN 0.5 ELSE (pop - a) / (b - a) END, 3) AS pop,
       ROUND(CASE WHEN d = c THEN 0.5 ELSE (old_females - c) / (d - c) END, 3) AS old_females
FROM f, s
"""

LOG_INTENSITY_MAP_SQL = f"""
WITH f AS ({FLAT_POINTS_SQL}),
l AS (SELECT doc_id, lon, lat, CASE WHEN pop + 1 > 0 THEN LOG10(pop + 1) END AS v FROM f),
s AS (SELECT MIN(v) a, MAX(v) b FROM l)
SELECT doc_id, lon, lat,
       CASE WHEN v IS NULL THEN NULL WHEN b = a THEN 0.5 ELSE (v - a) / (b - a) END AS intensity
FROM l, s
"""

TOP_TEN_POINTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pop DESC, doc_id) AS INTEGER) AS rank, doc_id, lon, lat, pop
FROM ({FLAT_POINTS_SQL}) f ORDER BY pop DESC, doc_id LIMIT 10
"""

_LOCATED = """
SELECT doc_id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat
FROM point_docs
WHERE len(geometry.coordinates) >= 2 AND geometry.coordinates[1] IS NOT NULL
  AND geometry.coordinates[2] IS NOT NULL
"""

BOX_LOOKUP_SQL = f"""
SELECT doc_id, lon, lat FROM ({_LOCATED}) p
WHERE lon BETWEEN 179 AND 180 AND lat BETWEEN 83 AND 84
"""

BOX_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lon, lat, doc_id) AS INTEGER) AS rank, doc_id, lon, lat
FROM ({BOX_LOOKUP_SQL}) b ORDER BY lon, lat, doc_id LIMIT 5
"""

_HAV = """2 * 6378100.0 * ASIN(SQRT(LEAST(GREATEST(
  POWER(SIN(RADIANS({lat2} - {lat1}) / 2), 2)
  + COS(RADIANS({lat1})) * COS(RADIANS({lat2})) * POWER(SIN(RADIANS({lon2} - {lon1}) / 2), 2), 0.0), 1.0)))"""

NEAREST_POINTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY d, doc_id) AS INTEGER) AS rank, doc_id, lon, lat, d AS distance_m
FROM (SELECT *, {_HAV.format(lon1="-179.95", lat1="83.3", lon2="lon", lat2="lat")} AS d FROM ({_LOCATED}) p) x
ORDER BY d, doc_id LIMIT 5
"""

DUPLICATE_LOCATION_REPORT_SQL = f"""
SELECT lon, lat, COUNT(*) AS n_docs, list_sort(list(doc_id)) AS doc_ids
FROM ({_LOCATED}) p GROUP BY lon, lat HAVING COUNT(*) >= 2
"""

NEAREST_HOTSPOT_DISTANCE_SQL = f"""
WITH h AS ({THRESHOLD_HOTSPOTS_SQL}),
p AS ({_LOCATED}),
d AS (SELECT p.doc_id, h.doc_id AS hotspot_doc_id,
             {_HAV.format(lon1="p.lon", lat1="p.lat", lon2="h.lon", lat2="h.lat")} AS distance_m
      FROM p, h)
SELECT p.doc_id, b.hotspot_doc_id, b.distance_m FROM p LEFT JOIN
  (SELECT doc_id, arg_min(hotspot_doc_id, (distance_m, hotspot_doc_id)) AS hotspot_doc_id,
          MIN(distance_m) AS distance_m FROM d GROUP BY doc_id) b USING (doc_id)
"""

POINT_GRID_CHECK_SQL = f"""
WITH g AS (SELECT * FROM rasters WHERE raster_id = 101),
p AS ({_LOCATED}),
b AS (SELECT doc_id, lon, lat, CAST(FLOOR((lon - g.origin_lon) / (128 * g.pixel_width)) AS INTEGER) AS block_col,
             CAST(FLOOR((lat - g.origin_lat) / (128 * g.pixel_height)) AS INTEGER) AS block_row,
             g.origin_lon AS ox, g.origin_lat AS oy, g.pixel_width AS dx, g.pixel_height AS dy,
             g.width AS w, g.height AS h FROM p, g)
SELECT doc_id, block_row, block_col,
       COALESCE(block_col >= 0 AND block_row >= 0 AND 128 * block_col < w AND 128 * block_row < h
                AND lon = ox + (128 * block_col + LEAST(128, w - 128 * block_col) / 2.0) * dx
                AND lat = oy + (128 * block_row + LEAST(128, h - 128 * block_row) / 2.0) * dy, FALSE) AS on_centre
FROM b
"""

SPATIAL_LAYOUT_WRITE_SQL = f"""
SELECT p.doc_id, p.lon, p.lat, CAST(FLOOR(p.lon) AS INTEGER) AS cell_x, CAST(FLOOR(p.lat) AS INTEGER) AS cell_y,
       d.properties.pop AS pop, d.properties.old_females AS old_females
FROM ({_LOCATED}) p JOIN point_docs d USING (doc_id)
"""
