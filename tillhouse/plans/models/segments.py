"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.derive import is_delivered
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "orders_delivered", "total_paid")


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2023, 6, 30),
    segments: int = 5,
) -> DataFrame:
    """Cluster paying customers by recency, frequency and spend.

    The three features are log-transformed, so that one reseller does not form its own segment,
    and standardised before k-means. Segments are numbered from the lowest spend to the highest.
    """
    shop = Shop.open(spark, data_dir)
    rfm = materialize(
        shop.totalled_orders.filter(is_delivered())
        .groupBy("customerid")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders_delivered"),
            F.sum("order_price").alias("total_paid"),
        )
        .join(shop.customers, "customerid", "left_semi")
    )
    log_features = F.array(
        *[F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES]
    )
    # There cannot be more segments than distinct points, and k-means needs at least two.
    segments = rfm.select(log_features).distinct().limit(segments).count()
    if segments < 2:
        return rfm.withColumn("segment", F.lit(0))

    features = rfm.withColumn("logs", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=segments, seed=1, maxIter=50, tol=0.005),
    ]
    model = Pipeline(stages=stages).fit(features)

    centroid_spend = [
        centroid[_RFM_FEATURES.index("total_paid")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
