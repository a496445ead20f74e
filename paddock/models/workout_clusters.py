"""K-means clustering of hill workouts by pace profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, get, lit, transform

from paddock.features.workouts import Workout, with_main_workout
from paddock.functions.keys import RUNNER_KEY
from paddock.session import cached
from paddock.sources.feeds import Feeds, Source

NUM_CLUSTERS = 6
LAP_COLUMNS = ["lap4", "lap3", "lap2", "lap1"]

# Laps outside this range, in seconds, are canters or timing errors.
FASTEST_LAP, SLOWEST_LAP = 10, 20


def hill_laps(feeds: Feeds) -> DataFrame:
    """Return the four lap times, rounded to 0.1 s, of each main hill workout whose laps are all in range."""
    workout = Workout()
    lap_exprs = [
        F.round(lap, 1).alias(f"lap{mark}") for mark, lap in workout.hill_laps().items()
    ]
    range_filter = " AND ".join(
        f"{lap} BETWEEN {FASTEST_LAP} AND {SLOWEST_LAP}" for lap in LAP_COLUMNS
    )
    return (
        with_main_workout(feeds["race_entries"])
        .filter(workout.hill)
        .select(RUNNER_KEY, *lap_exprs)
        .filter(range_filter)
    )


def fit_centroids(
    laps: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> list[list[float]]:
    """Return the centroids, fastest first; fewer than `num_clusters` only if there are fewer distinct workouts.

    Identical workouts are aggregated into one weighted point. A lap has only 101 possible values, which
    bounds the number of points that each k-means iteration reads.
    """
    points = laps.groupBy(*LAP_COLUMNS).count().sortWithinPartitions(*LAP_COLUMNS)
    with cached(points):
        centroids = [
            list(point) for point in points.select(*LAP_COLUMNS).take(num_clusters + 1)
        ]
        if len(centroids) > num_clusters:
            vectors = VectorAssembler(
                inputCols=LAP_COLUMNS, outputCol="features"
            ).transform(points)
            # k-means|| can yield too few centroids on very small inputs, so fall back to random initialisation.
            for init_mode in ("k-means||", "random"):
                model = KMeans(
                    k=num_clusters,
                    weightCol="count",
                    initMode=init_mode,
                    tol=0.01,
                    seed=1,
                ).fit(vectors)
                centroids = [centroid.tolist() for centroid in model.clusterCenters()]
                if len(centroids) == num_clusters:
                    break
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def workout_profile_clusters(
    spark: SparkSession, source: Source, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each hill workout to its nearest pace profile cluster, as an alternative to the lap classes."""
    laps = hill_laps(Feeds(spark, source))
    centroids = lit(fit_centroids(laps, num_clusters)).cast("array<array<double>>")

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (col(lap) - centroid[index]) ** 2 for index, lap in enumerate(LAP_COLUMNS)
        )

    nearest_cluster_id = array_position("distances", array_min("distances")) - 1
    centroid = get(centroids, col("cluster_id").cast("int"))
    return (
        laps.withColumn("distances", transform(centroids, squared_distance))
        .withColumn("cluster_id", nearest_cluster_id)
        .withColumns(
            {
                lap.replace("lap", "centre"): centroid[index]
                for index, lap in enumerate(LAP_COLUMNS)
            }
        )
        .drop("distances")
    )
