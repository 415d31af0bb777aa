"""K-means clustering of points and selection of the most populous clusters.

The analysis clusters block points on unscaled (lon, lat, measures) vectors,
so the clusters are population bands more than regions.  It then keeps the
``n`` clusters whose centre has the highest value of the ranking measure
(the cluster's mean, not its total) and rescales the kept points' measures
to [0, 1].

MLlib's k-means start depends on how rows are split into partitions, so the
input is hash-partitioned by ``doc_id`` into a fixed number of partitions and
sorted within them before fitting; the same input then gives the same model.
Only the k centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from hotgrid.operators.features import in_clusters
from hotgrid.operators.measures import min_max_scale
from hotgrid.session import workspace


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns, in order and unscaled, into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def stable_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` into a fixed count and sort within partitions."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int = 15, seed: int = 1,
               key: str = "doc_id", partitions: int | None = None) -> tuple[KMeansModel, DataFrame]:
    """Fit k-means (k-means|| start, 20 iterations) on ``columns``.

    Returns the model and the assembled input in its stable layout.  With fewer
    distinct points than ``k`` the model has fewer centres.
    """
    spark = df.sparkSession
    workspace(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The fit scans its input once per iteration: the input is computed once
    # and saved to the checkpoint folder, so every pass reads plain rows.
    data = assemble(stable_layout(df, key, parts), columns).checkpoint()
    # The block solver fails when fewer than k distinct points exist.
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", solver="row").fit(data)
    return model, data


def cluster_centres(model: KMeansModel, columns: Sequence[str]) -> DataFrame:
    """One row per cluster id with its centre's coordinates by column name."""
    spark = SparkSession.getActiveSession()
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = StructType([StructField("cluster", IntegerType())]
                        + [StructField(c, DoubleType()) for c in columns])
    return spark.createDataFrame(rows, schema)


def assign_clusters(data: DataFrame, model: KMeansModel) -> DataFrame:
    """Label each row with the id of its nearest centre (column ``cluster``)."""
    return model.transform(data)


def top_clusters(centres: DataFrame, by: str, n: int, k: int) -> DataFrame:
    """The ``n`` centres with the largest ``by``; ties go to the smaller id.

    ``n`` must be below the requested ``k``.
    """
    if n >= k:
        raise ValueError(f"cannot single out {n} of {k} clusters: choose fewer")
    return centres.orderBy(F.col(by).desc(), F.col("cluster")).limit(n).select("cluster")


def unpack(df: DataFrame, vector: str, names: Sequence[str]) -> DataFrame:
    """Turn vector elements back into named double columns."""
    arr = vector_to_array(F.col(vector))
    return df.withColumns({n: F.get(arr, i) for i, n in enumerate(names)})


def cluster_hotspots(points: DataFrame, features: Sequence[str] = ("lon", "lat", "pop", "old_females"),
                     rank_by: str = "pop", k: int = 15, n: int = 7, seed: int = 1,
                     digits: int = 3) -> DataFrame:
    """Points of the ``n`` clusters with the highest mean ``rank_by``, rescaled.

    Measures (the features other than lon and lat) of the kept points are
    min-max scaled over the kept points only and rounded to ``digits``.
    Columns: doc_id, lon, lat, the measures and ``cluster``.
    """
    measures = [c for c in features if c not in ("lon", "lat")]
    model, data = fit_kmeans(points.select("doc_id", *features), features, k, seed)
    centres = cluster_centres(model, features)
    kept = in_clusters(assign_clusters(data, model), top_clusters(centres, rank_by, n, k))
    flat = kept.select("doc_id", *features, "cluster")
    out = min_max_scale(flat, measures, digits=digits)
    return out.select("doc_id", "lon", "lat", *measures, "cluster")


def densest_cluster(points: DataFrame, measure: str, k: int = 10, n: int = 1,
                    seed: int = 1) -> DataFrame:
    """Every point with its cluster and whether that cluster is among the top ``n``.

    Clusters on (lon, lat, measure); the flag marks clusters with the highest
    mean ``measure``.
    """
    features = ["lon", "lat", measure]
    model, data = fit_kmeans(points.select("doc_id", *features), features, k, seed)
    centres = cluster_centres(model, features)
    chosen = F.broadcast(top_clusters(centres, measure, n, k).withColumn("__top", F.lit(True)))
    labelled = assign_clusters(data, model).join(chosen, "cluster", "left")
    return labelled.select("doc_id", *features, "cluster",
                           F.coalesce(F.col("__top"), F.lit(False)).alias("in_top_cluster"))
