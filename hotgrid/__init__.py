"""hotgrid: find population hotspots in gridded geographic data with Spark.

The library turns population rasters (stored as tiles), point features on a
message topic, a stored point collection and a results change feed into
DataFrames, and answers the questions an analyst asks of them: block sums,
hotspot selection by share of maximum or by k-means clustering, spatial
lookups, location upserts and GeoJSON exports.

Every public function takes and returns Spark DataFrames (or starts a
Structured Streaming query); nothing is collected to the driver except raster
headers and cluster centres.
"""

__version__ = "0.1.0"
