"""Weather regimes from k-means clustering of temperature, humidity and cloud cover.

A good k-means result needs several initialisations of many iterations each, and each iteration
would scan the index. The readings are therefore first aggregated into a weighted grid of bounded
size, on which the initialisations run. The best model is then refined on all readings, usually
in two scans.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    stddev_pop,
    when,
)

from skygauge.functions.columns import sum_of
from skygauge.functions.numbers import is_percentage, is_plausible_temperature
from skygauge.session import run_concurrently, materialize_to_parquet
from skygauge.sources.tables import read_table

FEATURES = ("temperature_2m", "relative_humidity_2m", "cloud_cover")

# Four cells per standard deviation, clamped to +/-4 standard deviations: at most 33^3 cells.
_CELLS_PER_STDDEV = 4
_MAX_CELL_INDEX = 16
_NUM_INITS = 6
# A run on the grid has converged once no centroid moves more than this many standard deviations.
_INIT_TOLERANCE = 0.01
# Refinement on all readings stops once at most this fraction of them would change regime.
_CONVERGENCE_THRESHOLD = 0.01

_Point = Sequence[float]


def find_regimes(documents: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each plausible document's ``regime`` and its ``distance`` from that regime's mean.

    Distances are in standard deviations of the three features.
    """
    temperature, humidity, cloud = FEATURES
    is_valid = is_plausible_temperature(temperature) & is_percentage(humidity)
    points = _standardise_features(documents.filter(is_valid & is_percentage(cloud)))
    centroids = _init_centroids(points, num_clusters)
    if not centroids:
        return points.select(
            "doc_id", lit(0).alias("regime"), lit(0.0).alias("distance")
        )
    centroids, means = _run_kmeans(points, centroids)
    distance = sqrt(get(_squared_distances(means), "regime")).alias("distance")
    return _assign_regimes(points, centroids).select("doc_id", "regime", distance)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the indexed readings into six weather regimes."""
    return find_regimes(read_table(spark, data_dir, "weather_docs"))


def _standardise_features(documents: DataFrame) -> DataFrame:
    def mean_and_stddev(name: str) -> Column:
        return array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))

    feature_stats = documents.agg(*map(mean_and_stddev, FEATURES)).first()
    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }
    return documents.select("doc_id", *FEATURES).withColumns(standardised)


def _init_centroids(points: DataFrame, num_clusters: int) -> list[_Point]:
    """Return ``num_clusters`` distinct centroids, or all distinct points if there are fewer."""
    min_index = lit(-_MAX_CELL_INDEX)
    max_index = lit(_MAX_CELL_INDEX)
    cell_key = (
        least(greatest(floor(col(name) * _CELLS_PER_STDDEV), min_index), max_index)
        for name in FEATURES
    )
    grid = points.groupBy(*cell_key).agg(
        _mean_point().alias("mean"), count("*").alias("weight")
    )
    cells = materialize_to_parquet(
        grid.select(array_to_vector("mean").alias("features"), "weight")
    )
    if cells.count() >= num_clusters:
        estimators = (
            KMeans(k=num_clusters, weightCol="weight", tol=_INIT_TOLERANCE, seed=seed)
            for seed in range(_NUM_INITS)
        )
        models = run_concurrently(
            points.sparkSession, *(partial(kmeans.fit, cells) for kmeans in estimators)
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
        if len(centroids) == num_clusters:
            return [centroid.tolist() for centroid in centroids]
    return points.select(*FEATURES).distinct().orderBy(*FEATURES).take(num_clusters)


def _run_kmeans(
    points: DataFrame, centroids: list[_Point]
) -> tuple[list[_Point], list[_Point]]:
    """Run k-means iterations, one scan each, and return the centroids and their cluster means."""
    num_clusters = len(centroids)
    prev_centroids = None
    while True:
        means, reassigned_fraction = _kmeans_step(
            points, centroids, prev_centroids or centroids
        )
        if prev_centroids and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return prev_centroids, centroids
        if len(means) < num_clusters:
            prev_centroids = None
            centroids = [*means, _farthest_point(points, means)]
        else:
            prev_centroids, centroids = centroids, means


def _kmeans_step(
    points: DataFrame, centroids: list[_Point], prev_centroids: list[_Point]
) -> tuple[list[_Point], float]:
    """Return the mean of each non-empty cluster and the fraction of points reassigned."""
    previous_df = _assign_regimes(points, prev_centroids).withColumnRenamed(
        "regime", "before"
    )
    num_reassigned = count_if(col("regime") != col("before"))
    regimes = (
        _assign_regimes(previous_df, centroids)
        .groupBy("regime")
        .agg(_mean_point(), count("*"), num_reassigned)
    )
    _, means, sizes, reassigned_counts = zip(*sorted(regimes.take(len(centroids))))
    return list(means), sum(reassigned_counts) / sum(sizes)


def _farthest_point(points: DataFrame, centroids: list[_Point]) -> _Point:
    distance = array_min(_squared_distances(centroids))
    return points.agg(max_by(array(*FEATURES), distance)).first()[0]


def _assign_regimes(points: DataFrame, centroids: list[_Point]) -> DataFrame:
    nearest_index = array_position("distances", array_min("distances")).cast("int") - 1
    distances_df = points.withColumn("distances", _squared_distances(centroids))
    return distances_df.withColumn("regime", nearest_index)


def _mean_point() -> Column:
    return array(*map(avg, FEATURES))


def _squared_distances(centroids: list[_Point]) -> Column:
    coordinates = [col(name) for name in FEATURES]

    def squared_distance_to(centroid: _Point) -> Column:
        return sum_of((x - c) ** 2 for x, c in zip(coordinates, centroid))

    return array(*map(squared_distance_to, centroids))
