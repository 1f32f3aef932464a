"""Cluster displays into load profiles by their mean CPU, RAM and latency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

NUM_PROFILES = 4
LOAD_FEATURES = {
    "mean_cpu": "cpu_percentual",
    "mean_ram": "ram_percentual",
    "mean_latency": "latencia",
}


def mean_loads(readings: DataFrame) -> DataFrame:
    """Compute mean CPU, RAM and latency per display, dropping displays that lack any of the three.

    Negative values, such as lost pings, are ignored.
    """
    means = [
        F.avg(F.when(F.col(column) >= 0, F.col(column))).alias(name)
        for name, column in LOAD_FEATURES.items()
    ]
    return filter_not_null(readings.groupBy("id_display").agg(*means), *LOAD_FEATURES)


def with_cluster_id(
    loads_df: DataFrame, num_clusters: int = NUM_PROFILES, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardised means."""
    loads_df = materialize(loads_df)
    if loads_df.select(*LOAD_FEATURES).distinct().count() < 2:
        return loads_df.withColumn("cluster_id", F.lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(LOAD_FEATURES), outputCol="means"
    ).transform(loads_df)
    scaled_df = (
        StandardScaler(inputCol="means", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*loads_df.columns, "cluster_id")


def display_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each display's mean load and cluster, for choosing alert thresholds and hardware."""
    return with_cluster_id(
        mean_loads(extract_readings(landed.read_telemetry(spark, data_dir)))
    )
