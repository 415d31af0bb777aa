"""Cluster models kept as tables of centres, applied and continued without a new fit.

A model is a handful of rows (centre_id, run_at and one column per feature), so
it is read once and becomes part of the expressions that label points.  Batches
and streams are labelled alike, and every point can be compared with all
centres in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A model has a few centres; a larger table is not one.
MAX_CENTRES = 1000


@dataclass(frozen=True)
class CentreModel:
    """Centres by id, in the order of their ids, as coordinates over ``features``."""

    features: tuple[str, ...]
    centres: dict[int, tuple[float, ...]]

    def _distances(self) -> list[Column]:
        """Per centre a struct of squared distance, id and coordinates."""
        out = []
        for key, centre in self.centres.items():
            squares = [(F.col(f).cast("double") - F.lit(x)) * (F.col(f).cast("double") - F.lit(x)) for f, x in zip(self.features, centre)]
            out.append(F.struct(sum(squares[1:], squares[0]).alias("square"), F.lit(key).cast("bigint").alias("centre_id"),
                                F.array(*map(F.lit, centre)).alias("centre")))
        return out

    def nearest(self) -> Column:
        """The nearest centre (square, centre_id, centre); ties go to the smaller id."""
        return F.array_min(F.array(*self._distances()))

    def nearest_two(self) -> Column:
        """The two nearest centres, the nearest first; one if the model has no other."""
        return F.slice(F.array_sort(F.array(*self._distances())), 1, 2)

    def top(self, by: str, n: int) -> list[int]:
        """Ids of the ``n`` centres with the greatest ``by``; ties go to the smaller id."""
        at = self.features.index(by)
        return sorted(self.centres, key=lambda key: (-self.centres[key][at], key))[:n]


def latest_model(saved: DataFrame, features: Sequence[str]) -> CentreModel:
    """The saved centres with the greatest ``run_at``."""
    newest = saved.agg(F.max("run_at")).scalar()
    rows = saved.where(F.col("run_at") == newest).select("centre_id", *features).limit(MAX_CENTRES + 1).collect()
    if not 0 < len(rows) <= MAX_CENTRES:
        raise ValueError(f"the last saved model must have 1 to {MAX_CENTRES} centres, not {len(rows)}")
    return CentreModel(tuple(features), {r.centre_id: tuple(r[f] for f in features) for r in sorted(rows)})


def save_model(model: CentreModel, path: str, spark: SparkSession) -> None:
    """Append a model to the table of saved centres at ``path`` as its newest version.

    The centres get new ids after the table's largest one, in the order of the
    model's ids, so ids stay unique over all versions.
    """
    saved = spark.read.parquet(path)
    first = (saved.agg(F.max("centre_id")).first()[0] or 0) + 1
    rows = spark.createDataFrame([(first + i, *centre) for i, centre in enumerate(model.centres.values())],
                                 "centre_id bigint, " + ", ".join(f"{f} double" for f in model.features))
    rows.withColumn("run_at", F.current_timestamp()).select(*saved.columns).coalesce(1).write.mode("append").parquet(path)


def refine(points: DataFrame, model: CentreModel, steps: int = 20, tolerance: float = 1e-4) -> tuple[CentreModel, list[tuple]]:
    """Continue k-means from a model's centres.

    Each step gives every point to its nearest centre and moves the centres to
    the means of their points; a centre without points stays.  It ends after
    ``steps`` steps or when no centre moves by more than ``tolerance``.  Each
    step is one aggregate of as many rows as there are centres.

    Returns the last model and, per step and centre, (step, centre_id, points,
    cost, *centre), where cost is the sum of squared distances before the move.
    """
    history = []
    for step in range(1, steps + 1):
        given = points.select(*model.features, model.nearest().alias("near"))
        sums = given.groupBy("near.centre_id").agg(F.count("*").alias("points"), F.sum("near.square").alias("cost"),
                                                   *[F.avg(f).alias(f) for f in model.features])
        found = {r.centre_id: r for r in sums.collect()}
        moved = {key: tuple(found[key][f] for f in model.features) if key in found else centre for key, centre in model.centres.items()}
        furthest = max(sum((a - b) ** 2 for a, b in zip(moved[key], centre)) for key, centre in model.centres.items()) ** 0.5
        model = CentreModel(model.features, moved)
        history += [(step, key, found[key].points if key in found else 0, found[key].cost if key in found else 0.0, *centre)
                    for key, centre in moved.items()]
        if furthest <= tolerance:
            break
    return model, history
