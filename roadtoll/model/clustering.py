"""K-means clustering on categorical columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, when

from roadtoll.concurrency import map_concurrently
from roadtoll.functions.measures import row_number_by
from roadtoll.storage import cached

# K-means converges to a local optimum, so keep the best of several initializations.
STARTS = 3


def cluster_codes(
    points: DataFrame, columns: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add ``cluster_id`` to a materialized table of distinct code combinations weighted by ``n``.

    Codes are one-hot encoded. Clustering the weighted combinations has the same cost function as
    clustering the underlying rows, but the work doesn't grow with the row count.
    """
    n_points, mean_weight = points.agg(count("*"), avg("n")).first()
    if n_points <= n_clusters:
        return points.withColumn("cluster_id", row_number_by(columns) - 1)
    items_sql = ", ".join(f"concat('{column}=', {column})" for column in columns)
    with_items = points.withColumn("items", expr(f"array({items_sql})"))
    encoder = CountVectorizer(
        inputCol="items", outputCol="features", vocabSize=2**31 - 1
    )
    vectors = encoder.fit(with_items).transform(with_items)

    # MLlib ignores weights when sampling initial centroids. Splitting high-weight points into
    # replicas of roughly the mean weight corrects their sampling odds without changing the cost.
    n_replicas = f"int(ceil(n / {mean_weight}))"
    replicated = vectors.selectExpr(
        "features", f"explode(array_repeat(n / {n_replicas}, {n_replicas})) AS n"
    )
    with cached(replicated):

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=n_clusters, weightCol="n", predictionCol="cluster_id", seed=seed
            ).fit(replicated)

        models = map_concurrently(points.sparkSession, fit, range(STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(vectors).select(*columns, "n", "cluster_id")
    return _fill_empty_clusters(assignments, columns, n_clusters)


def _fill_empty_clusters(
    assignments: DataFrame, columns: Sequence[str], n_clusters: int
) -> DataFrame:
    """Fill each empty cluster with a high-weight point from a multi-point cluster to lower cost."""
    top_points = (
        assignments.withColumn(
            "rank", row_number_by([desc("n"), *columns], ["cluster_id"])
        )
        .where(col("rank") <= n_clusters)
        .collect()
    )
    empty_cluster_ids = sorted(
        set(range(n_clusters)) - {point.cluster_id for point in top_points}
    )
    candidates = sorted(
        (point for point in top_points if point.rank > 1), key=lambda point: -point.n
    )
    cluster_col = col("cluster_id")
    for cluster_id, point in zip(empty_cluster_ids, candidates):
        matches_point = " AND ".join(
            f"{column} = {point[column]}" for column in columns
        )
        cluster_col = when(expr(matches_point), cluster_id).otherwise(cluster_col)
    return assignments.withColumn("cluster_id", cluster_col)
