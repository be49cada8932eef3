"""Market basket analysis: products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import look_up
from daybook.sources.folders import stage
from daybook.sources.tables import Source, Tables


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, for bundle planning.

    ``lift`` is the ratio of observed co-occurrences to those expected by chance. Baskets of any
    size are included, but large ones are never exploded into all of their pairs.
    """
    if min_orders < 2:
        raise ValueError(f"a pair is repeated from 2 orders on, not from {min_orders}")
    tables = Tables(spark, source)
    items = stage(
        tables["order_items"]
        .select("order_id", "product_id")
        .join(tables["products"], "product_id", "left_semi")
        .join(tables["shop_orders"], "order_id", "left_semi")
        .distinct()
    )
    basket_sizes = stage(items.groupBy("order_id").agg(F.count("*").alias("size")))
    order_counts = stage(items.groupBy("product_id").agg(F.count("*").alias("orders")))
    items_with_counts = stage(
        look_up(look_up(items, basket_sizes, "order_id"), order_counts, "product_id")
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        _count_shared_orders(items_with_counts)
        .where(F.col("shared_orders") >= min_orders)
        .join(order_counts.toDF("product_a", "orders_a"), "product_a")
        .join(order_counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.col("shared_orders").cast("double")
            * basket_sizes.count()
            / lift_denominator,
        )
    )


def _count_shared_orders(items: DataFrame) -> DataFrame:
    """Count the shared baskets of every product pair that appears in more than one.

    Two baskets and two products form a 4-cycle, enumerated only from its highest-degree vertex, as
    in Chiba and Nishizeki, "Arboricity and subgraph listing algorithms" (1985). The cost per item is
    then min(basket size, product order count). The product-side and basket-side searches may each
    undercount a pair, but the one starting from its highest-degree vertex counts all of its baskets.
    """
    paired_products = items.select(
        "order_id",
        F.col("product_id").alias("mate"),
        F.col("orders").alias("mate_orders"),
    )
    product_side_counts = (
        items.where(F.col("orders") >= F.col("size"))
        .join(paired_products.where(F.col("mate_orders") > 1), "order_id")
        .where(F.struct("orders", "product_id") > F.struct("mate_orders", "mate"))
        .groupBy("product_id", "mate")
        .count()
    )
    paired_baskets = items.select(
        "product_id",
        F.col("order_id").alias("rival"),
        F.col("size").alias("rival_size"),
    )
    shared_items = stage(
        items.where(F.col("size") > F.col("orders"))
        .join(paired_baskets, "product_id")
        .where(F.struct("size", "order_id") > F.struct("rival_size", "rival"))
        .select("order_id", "rival", "product_id")
    )
    basket_side_counts = (
        shared_items.join(
            shared_items.withColumnRenamed("product_id", "mate"), ["order_id", "rival"]
        )
        .where(F.col("product_id") < F.col("mate"))
        .groupBy("product_id", "mate", "order_id")
        .agg((F.count("*") + 1).alias("count"))
        .drop("order_id")
    )
    sorted_pair = F.least("product_id", "mate"), F.greatest("product_id", "mate")
    return (
        product_side_counts.where(F.col("count") > 1)
        .union(basket_side_counts)
        .groupBy(sorted_pair[0].alias("product_a"), sorted_pair[1].alias("product_b"))
        .agg(F.max("count").alias("shared_orders"))
    )
