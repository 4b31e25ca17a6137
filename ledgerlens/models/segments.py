"""Segment users by balance and outgoing activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from ledgerlens.models.linear import feature_vector
from ledgerlens.operators.accounts import with_sender_user_id
from ledgerlens.runtime.scratch import Scratch
from ledgerlens.runtime.threads import map_concurrently

_LEVELS = {
    "balance_level": "log1p(double(greatest(balance, 0)) / 1e6)",
    "count_level": "log1p(zeroifnull(sent_count))",
    "volume_level": "log1p(double(greatest(sent_amount, 0)) / 1e6)",
}
_CELLS_PER_STDDEV = 10


def user_segments(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    k: int = 5,
    n_init: int = 3,
) -> DataFrame:
    """Return each user's three log features and a ``segment`` from k-means on the scaled features.

    Users are first aggregated into a fine grid whose cell count barely grows with the user count.
    This makes it cheap to run k-means to convergence ``n_init`` times and keep the best model.
    Segments are numbered in ascending order of the sum of their centroid's coordinates.
    """
    scratch = Scratch(users.sparkSession, "segments")
    stddev_aggs = {name: stddev_pop(name) for name in _LEVELS}
    features, stats = scratch.measure(
        _user_features(users, cards, transactions), users=count("*"), **stddev_aggs
    )
    if not stats["users"]:
        return features.withColumn("segment", lit(0))

    scaled_exprs = [
        f"{name} / {stats[name] if stats[name] > 1e-9 else 1:.12g}D" for name in _LEVELS
    ]
    grid_cells, stats = scratch.measure(
        features.groupBy(
            *(F.expr(f"round({expr} * {_CELLS_PER_STDDEV})") for expr in scaled_exprs)
        )
        .agg(count("*").alias("users"), *(avg(name).alias(name) for name in _LEVELS))
        .select("users", *_LEVELS)
        .sortWithinPartitions(*_LEVELS),
        cells=count("*"),
    )
    points = grid_cells.select("users", feature_vector(scaled_exprs))
    if stats["cells"] <= k:
        centroids = [point.features for point in points.collect()]
    else:
        centroids = _fit_best_centroids(points, k, n_init)
    scratch.release(grid_cells)

    distances_sql = ", ".join(
        " + ".join(
            f"pow({expr} - {coord}D, 2)"
            for expr, coord in zip(scaled_exprs, centroid, strict=True)
        )
        for centroid in sorted(centroids, key=sum)
    )
    nearest_sql = f"int(array_position(array({distances_sql}), array_min(array({distances_sql})))) - 1"
    return features.withColumn("segment", F.expr(nearest_sql))


def _fit_best_centroids(points: DataFrame, k: int, n_init: int) -> list:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100, tol=0.005, weightCol="users").fit(
            points
        )

    models = map_concurrently(points.sparkSession, fit, range(n_init))
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _user_features(
    users: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    per_card = transactions.groupBy("from_card_id").agg(
        count("*").alias("sent_count"), F.sum("amount").alias("sent_amount")
    )
    per_user = (
        with_sender_user_id(per_card, cards)
        .groupBy("user_id")
        .agg(
            F.sum("sent_count").alias("sent_count"),
            F.sum("sent_amount").alias("sent_amount"),
        )
    )
    return (
        users.filter("id IS NOT NULL")
        .groupBy(col("id").alias("user_id"))
        .agg(F.max("total_balance").alias("balance"))
        .join(per_user, "user_id", "left")
        .selectExpr("user_id", *(f"{expr} AS {name}" for name, expr in _LEVELS.items()))
    )
