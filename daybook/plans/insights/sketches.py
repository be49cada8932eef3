"""Approximate aggregations using mergeable sketches, whose size does not grow with row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.marketplace.commissions import get_sales_lines
from daybook.schemas import MONEY
from daybook.sources.tables import Source, Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
DISTINCT_COUNT_BITS = 14
# A quantile's rank error is at most 1/2000 of its group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
SKETCH_MERGE_GROUPS = 256


def approx_vendor_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each vendor's distinct buyers per month and overall (``sales_month`` = 'all')."""
    sales = get_sales_lines(Tables(spark, source)).dropna(
        subset=["vendor_id", "customer_id"]
    )
    monthly_sketches = sales.groupBy("vendor_id", "sales_month").agg(
        F.hll_sketch_agg("customer_id", DISTINCT_COUNT_BITS).alias("sketch")
    )
    return (
        monthly_sketches.withColumn(
            "sales_month", F.explode(F.array("sales_month", F.lit("all")))
        )
        .groupBy("vendor_id", "sales_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def approx_treatment_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 charged cost of each treatment type in use."""
    tables = Tables(spark, source)
    # Integer cents lose no precision in the sketch, so each estimate is an observed cost.
    cost_cents = (F.col("treatment_cost") * 100).cast("bigint")
    stats_by_type = (
        tables["treatments"]
        .groupBy("treatment_type_id")
        .agg(
            F.count("*").alias("treatment_count"),
            F.percentile_approx(
                cost_cents, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    quantile_columns = [
        (F.col("cents")[index].cast("decimal(12,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return stats_by_type.join(tables["treatment_types"], "treatment_type_id").select(
        "treatment_type_id", "standard_cost", "treatment_count", *quantile_columns
    )


def approx_hot_products(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find products that account for more than ``1 / one_in`` of order request deliveries.

    A frequent-items sketch finds these heavy hitters in one pass, without a count per product.
    It is sized for an error below a quarter of that share, and the cutoff is three quarters of
    the share, so no hot product is missed and none below half the share is returned.
    """
    max_items_tracked = 20 * one_in
    requested_products = (
        Tables(spark, source).deliveries("place_order").select("product_id").dropna()
    )
    merged_sketch = (
        requested_products.groupBy(
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger")
        )
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that an empty log yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged_sketch.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .where(F.col("count") * (4 * one_in) > F.col("rows") * 3)
        .select(F.col("item").alias("product_id"), F.col("count").alias("deliveries"))
    )
