"""A classifier for devices that scan networks or flood mail servers.

It uses behavioral features only: a device's service usage and its peak fan-out per time bucket.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions.times import timestamp_lit, time_bucket_index
from natledger.models.services import SERVICE_PORTS, is_udp, uses, uses_high_port
from natledger.models.training import repartition_deterministically
from natledger.session import checkpoint
from natledger.sources.exports import write_export

BURST_SECONDS = 300
TRAFFIC_TYPES = (*SERVICE_PORTS, "high", "udp")
PEAK_METRICS = ("connections", "addresses", "ports")
FEATURES = (
    "connection_count",
    *(f"peak_{name}" for name in (*PEAK_METRICS, "mail", "remote")),
    *(f"{kind}_share" for kind in TRAFFIC_TYPES),
)
DEFAULT_SCORE = 0.5


def build_device_features(connections: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` columns for each device."""
    conditions = dict(
        zip(TRAFFIC_TYPES, (*map(uses, SERVICE_PORTS), uses_high_port(), is_udp()))
    )
    bursts = connections.groupBy(
        "src_mac", time_bucket_index("event_time", BURST_SECONDS)
    ).agg(
        F.count("*").alias("connections"),
        F.count_distinct("dst_ip").alias("addresses"),
        F.count_distinct("dst_port").alias("ports"),
        *(F.count_if(condition).alias(kind) for kind, condition in conditions.items()),
    )
    return bursts.groupBy(F.col("src_mac").alias("mac_address")).agg(
        F.sum("connections").alias("connection_count"),
        *(
            F.max(name).alias(f"peak_{name}")
            for name in (*PEAK_METRICS, "mail", "remote")
        ),
        *(
            (F.sum(kind) / F.sum("connections")).alias(f"{kind}_share")
            for kind in TRAFFIC_TYPES
        ),
    )


def with_labels(
    devices: DataFrame, labels: DataFrame, test_from: datetime
) -> DataFrame:
    """Add the ``abusive`` label and ``label_use``, a train/test split by review time."""
    is_labeled = F.col("abusive").isin(0, 1)
    reviewed_at = F.col("reviewed_at")
    split = (
        F.when(is_labeled & (reviewed_at < timestamp_lit(test_from)), "train")
        .when(is_labeled & (reviewed_at >= timestamp_lit(test_from)), "test")
        .otherwise("none")
    )
    return devices.join(labels, "mac_address", "left").withColumn("label_use", split)


def train_classifier(devices: DataFrame, seed: int = 0) -> PipelineModel | None:
    """Fit a random forest on the training set, or return ``None`` if either class is missing."""
    train_df = (
        devices.filter(F.col("label_use") == "train")
        .groupBy(*FEATURES, "abusive")
        .count()
    )
    if train_df.select("abusive").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(
        labelCol="abusive", weightCol="count", numTrees=40, seed=seed
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # copy() drops the training summary, whose SparkSession can't always be serialized for tasks.
    return (
        Pipeline(stages=[assembler, forest])
        .fit(repartition_deterministically(train_df))
        .copy()
    )


def score(devices: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``abuse_score``, from 0 to 1. Without a model, every device gets ``DEFAULT_SCORE``."""
    if model is None:
        return devices.withColumn("abuse_score", F.lit(DEFAULT_SCORE))
    abuse_score = vector_to_array(F.col("probability"))[1].alias("abuse_score")
    return model.transform(devices).select(*devices.columns, abuse_score)


def evaluate_on_test_set(scored: DataFrame) -> DataFrame:
    """Return one row with the test set's class counts and ROC AUC (null if a class is missing)."""
    test_df = scored.filter(F.col("label_use") == "test")
    class_counts = dict(test_df.groupBy("abusive").count().collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="abuse_score", labelCol="abusive", numBins=0
    )
    auc = evaluator.evaluate(test_df) if len(class_counts) == 2 else None
    return scored.sparkSession.range(1, numPartitions=1).select(
        F.lit(class_counts.get(1, 0)).alias("abusive_devices"),
        F.lit(class_counts.get(0, 0)).alias("harmless_devices"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def classify_devices(
    connections: DataFrame, labels: DataFrame, test_from: datetime, output_dir: str
) -> DataFrame:
    """Train and save a ``model``, score devices with it, and export its ``quality`` metrics."""
    devices = checkpoint(
        with_labels(build_device_features(connections), labels, test_from)
    )
    model = train_classifier(devices)
    if model is not None:
        model.save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
    scored = score(devices, model)
    write_export(evaluate_on_test_set(scored), f"{output_dir}/quality", "json")
    return scored.select("mac_address", "label_use", "connection_count", "abuse_score")
