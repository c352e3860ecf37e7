"""Device segmentation using k-means clustering on each device's service usage shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.models.services import is_udp, uses, uses_high_port
from natledger.models.training import repartition_deterministically
from natledger.session import checkpoint

SHARE_COLUMNS = ("web_share", "dns_share", "system_share", "high_share", "udp_share")


def compute_service_shares(connections: DataFrame) -> DataFrame:
    """Compute ``SHARE_COLUMNS`` per device, ignoring connections without a destination port."""
    uses_system_port = ~(uses("web") | uses("dns") | uses_high_port())
    conditions = (
        uses("web"),
        uses("dns"),
        uses_system_port,
        uses_high_port(),
        is_udp(),
    )
    return (
        connections.filter(F.col("dst_port").isNotNull())
        .groupBy(F.col("src_mac").alias("mac_address"))
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions)
            )
        )
    )


def segment_devices(
    connections: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each device's shares and ``segment``. Equal shares train as one weighted sample."""
    devices = checkpoint(compute_service_shares(connections))
    profiles = repartition_deterministically(devices.groupBy(*SHARE_COLUMNS).count())
    if len(profiles.take(2)) < 2:
        return devices.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment", tol=1e-3
    )
    model = kmeans.fit(assembler.transform(profiles))
    return model.transform(assembler.transform(devices)).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Compute the device count and mean shares of each segment."""
    means = (F.avg(name).alias(name) for name in SHARE_COLUMNS)
    return segmented.groupBy("segment").agg(F.count("*").alias("devices"), *means)
