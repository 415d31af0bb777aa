"""Jobs on saved cluster models and on the finer stored point collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.centres import CentreModel, latest_model, refine, save_model
from hotgrid.operators.cluster import fit_kmeans
from hotgrid.session import read_table, run_folder
from hotgrid.sources.points import flatten_points, read_point_docs

FEATURES = ("lon", "lat", "pop", "old_females")
FINE_POINTS = "fine_point_docs"


def cluster_membership_check(spark: SparkSession, base_dir: str, k: int = 15, seed: int = 1) -> DataFrame:
    """Every fine point with its cluster's centre and the nearest other one, and its distance to both.

    A point much nearer to its own centre is a clear member; one about as near
    to another lies between clusters.
    """
    points = flatten_points(read_point_docs(spark, base_dir, FINE_POINTS))
    fitted, data = fit_kmeans(points, FEATURES, k, seed)
    model = CentreModel(FEATURES, {i: tuple(map(float, c)) for i, c in enumerate(fitted.clusterCenters())})
    near = data.withColumn("near", model.nearest_two())
    own, other = F.get("near", F.lit(0)), F.get("near", F.lit(1))
    return near.select("doc_id", own["centre_id"].cast("int").alias("cluster"), own["centre"].alias("centre"), F.sqrt(own["square"]).alias("own_distance"),
                       other["centre"].alias("other_centre"), F.sqrt(other["square"]).alias("other_distance"))


def saved_model_refit(spark: SparkSession, base_dir: str, models: str | None = None) -> DataFrame:
    """Continue k-means from the last saved centres on the fine points, and save the result as a new version.

    ``models`` is the table of saved centres to continue and to append to; by
    default the job starts a new one with the stored versions.  Returns one row
    per step and centre: the points given to it, their cost before the move,
    and the centre after it.
    """
    if models is None:
        models = f"{run_folder(spark, 'saved_model_refit')}/saved_centres"
        read_table(spark, base_dir, "saved_centres").write.parquet(models)
    model = latest_model(spark.read.parquet(models), FEATURES)
    points = flatten_points(read_point_docs(spark, base_dir, FINE_POINTS)).select(*FEATURES).checkpoint()
    model, history = refine(points, model)
    save_model(model, models, spark)
    return spark.createDataFrame(history, "step int, centre_id bigint, points bigint, cost double, " + ", ".join(f"{f} double" for f in FEATURES))
