"""MLlib estimators configured for reproducible results and robustness to small datasets."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    md5,
    stddev_pop,
    struct,
    substring,
    when,
)

from cleanmart.functions import ColumnOrName, as_column

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

# Light L2 regularization keeps the solution unique when features are collinear.
_RIDGE = 1e-3
_POINTS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4


def holdout_split(key: ColumnOrName, labeled: Column) -> Column:
    """Hold out about 25% of the labeled rows for testing, chosen deterministically by key hash."""
    is_holdout = substring(md5(key), 1, 1) < "4"
    return when(labeled & is_holdout, TEST).when(labeled, TRAIN).otherwise(UNLABELED)


def _vector(features: Sequence[ColumnOrName]) -> Column:
    return array_to_vector(
        array(*(as_column(feature).cast("double") for feature in features))
    )


def _round_statistic(value: float) -> float:
    """Round to six significant digits, since later digits depend on task completion order."""
    return float(f"{value:.6g}")


def fit_linear(
    train: DataFrame,
    features: Sequence[ColumnOrName],
    label: Column,
    intercept: bool = True,
) -> Column:
    """Fit a linear regression and return its prediction expression; null if ``train`` is empty."""
    min_label, max_label = train.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return lit(min_label).cast("double")
    examples = train.select(_vector(features).alias("features"), label.alias("label"))
    model = LinearRegression(
        solver="normal", regParam=_RIDGE, fitIntercept=intercept
    ).fit(examples)
    terms = zip(features, model.coefficients, strict=True)
    weighted_sum = sum(
        as_column(feature) * _round_statistic(weight) for feature, weight in terms
    )
    return weighted_sum + _round_statistic(model.intercept)


def classify(
    rows: DataFrame,
    train: DataFrame,
    features: Sequence[ColumnOrName],
    label: str,
    output: str,
) -> DataFrame:
    """Predict a low-cardinality string label by Gaussian naive Bayes; null for empty ``train``."""
    classes = sorted(row[0] for row in train.select(label).distinct().collect())
    if not classes:
        return rows.withColumn(output, lit(None).cast("string"))
    labels = lit(classes)
    label_index = array_position(labels, col(label)) - 1
    examples = train.select(
        _vector(features).alias("features"), label_index.alias("label")
    )
    model = NaiveBayes(
        modelType="gaussian", probabilityCol="", rawPredictionCol=""
    ).fit(examples)
    predictions = model.transform(rows.withColumn("features", _vector(features)))
    return predictions.select(
        *rows.columns, labels[col("prediction").cast("int")].alias(output)
    )


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    candidates = [
        struct(
            sum((x - c) * (x - c) for x, c in zip(point, centroid, strict=True)).alias(
                "distance"
            ),
            lit(cluster_id).alias("segment"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def fit_segments(
    rows: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> Column:
    """Fit k-means on features scaled to unit variance and return the cluster ID expression.

    Constant features are ignored. The centroid of an empty cluster is moved to the farthest
    point, so all ``k`` clusters are used if there are at least ``k`` distinct points.
    """
    num_rows, *stddevs = rows.agg(count("*"), *map(stddev_pop, features)).first()
    point = [
        col(name) / _round_statistic(sd)
        for name, sd in zip(features, stddevs, strict=True)
        if sd
    ]
    if not point:
        return lit(0)

    # Initialization samples each partition in order, so the layout must depend only on the values.
    num_partitions = max(math.ceil(num_rows / _POINTS_PER_PARTITION), _MIN_PARTITIONS)
    partitioned = rows.repartition(num_partitions, *features).sortWithinPartitions(
        *features
    )
    model = KMeans(k=k, seed=seed).fit(
        partitioned.select(_vector(point).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids += [centroids[0]] * (k - len(centroids))

    while True:
        nearest = _nearest_centroid(point, centroids)
        farthest_point = F.max(struct(nearest["distance"], array(*point)))
        farthest_by_cluster = dict(
            rows.groupBy(nearest["segment"]).agg(farthest_point).collect()
        )
        empty_clusters = set(range(k)) - farthest_by_cluster.keys()
        distance, outlier = max(farthest_by_cluster.values())
        if not empty_clusters or distance == 0:
            return nearest["segment"]
        centroids[min(empty_clusters)] = outlier
