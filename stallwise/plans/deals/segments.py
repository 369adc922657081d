"""SKU segmentation for targeting different types of deals."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, greatest, lit, log1p

from stallwise.clock import today
from stallwise.operators.scoring import compute_z_scores
from stallwise.plans.deals.skus import recent_sku_totals
from stallwise.settings import DealRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse

FEATURES = ("items_sold", "nmv", "coupon", "page_views")


def sku_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster recently sold SKUs by volume, revenue, voucher spend and traffic.

    Runs k-means on the four log-transformed, standardized features. Segments are numbered from
    1 in descending order of centroid revenue.
    """
    as_of = as_of or today()
    totals = recent_sku_totals(Warehouse(spark, data_dir), as_of, rule)
    skus = stage(totals.select("sku", *FEATURES))
    if skus.isEmpty():
        return skus.withColumn("segment_no", lit(1))

    log_features = {f"log_{name}": log1p(greatest(name, lit(0))) for name in FEATURES}
    log_transformed = skus.withColumns(log_features)
    scaled = log_transformed.withColumns(
        compute_z_scores(log_transformed, list(log_features))
    )
    vectors = VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(scaled)
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        vectors
    )

    revenues = [center[FEATURES.index("nmv")] for center in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=lambda cluster: -revenues[cluster]
    )
    segment_no = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return model.transform(vectors).select(
        *skus.columns, segment_no.alias("segment_no")
    )
