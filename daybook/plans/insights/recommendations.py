"""Top-k product recommendations per customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.joins import look_up
from daybook.operators.timeline import Timeline
from daybook.plans.marketplace.reviews import CUSTOMER_PRODUCT_KEY, get_stored_purchases
from daybook.schemas import RATING_RANGE
from daybook.sources.folders import stage
from daybook.sources.tables import Source, Tables

# Pseudo-count of purchases that smooths a customer's preferences towards global popularity.
PREFERENCE_SMOOTHING = 4.0
# Prior affinity added to every product, so that products with no sales can still be recommended.
NEW_PRODUCT_AFFINITY = 0.1

# Sentinel scope ("shelf" column) for all products. Categories are lower-cased, so it cannot collide.
ALL_CATEGORIES = "ALL"
# Ranks per chunk, used to spread customers who own many products across tasks and limit skew.
PLACES_PER_ROW = 1000


def recommend_products(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Recommend to each customer with an order the top ``k`` in-stock products they do not own.

    ``score`` estimates the probability that a product is the customer's next purchase: their
    preference for its category times the product's share of that category's total affinity. A
    purchase has an affinity of 1, scaled up or down if rated above or below the scale's midpoint.

    The top ``k`` is exact without a customer-product cross join. All customers share the same
    product ranking within a category, and likewise across categories they have never bought
    from. Each ranking therefore only needs scanning to a depth of ``k`` plus the number of
    products the customer already owns in that scope.
    """
    tables = Tables(spark, source)
    affinities = stage(_compute_affinities(tables))
    candidates = _generate_candidates(
        stage(_aggregate_customer_preferences(affinities, tables)),
        stage(_rank_in_stock_products(affinities, tables)),
        k,
    )
    # Spark keeps only each task's top k rows per customer before this window's shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.join(affinities, list(CUSTOMER_PRODUCT_KEY), "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .where(F.col("suggestion_rank") <= k)
        .select("customer_id", "suggestion_rank", "product_id", "score")
    )


def _generate_candidates(
    preferences: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return scored candidates that include each customer's top ``k`` unpurchased products."""
    is_global_scope = F.col("shelf") == ALL_CATEGORIES
    depth = F.col("owned") + k
    category_affinity = F.when(is_global_scope, 0.0).otherwise(F.col("liking"))
    raw_score = category_affinity * F.col(
        "share_of_category"
    ) + PREFERENCE_SMOOTHING * F.col("share_of_shop")
    # The score at the scan depth is a safe pruning threshold: any ranking that reaches that depth
    # contains k unpurchased products that score at least as high.
    customer_thresholds = (
        preferences.withColumn("place", depth)
        .join(rankings, ["shelf", "place"], "left")
        .groupBy("customer_id")
        .agg(
            F.zeroifnull(F.max(raw_score)).alias("to_beat"),
            F.max("liking").alias("all_liking"),
        )
    )
    chunk_end = F.col("first") + (PLACES_PER_ROW - 1)
    return (
        look_up(preferences, customer_thresholds, "customer_id")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), depth, F.lit(PLACES_PER_ROW)))
        )
        .repartition("customer_id", "first")
        .withColumn("place", F.explode(F.sequence("first", F.least(chunk_end, depth))))
        .join(rankings, ["shelf", "place"])
        .where(raw_score >= F.col("to_beat"))
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(
            F.max(raw_score / (F.col("all_liking") + PREFERENCE_SMOOTHING)).alias(
                "score"
            )
        )
    )


def _get_catalogue(tables: Tables) -> DataFrame:
    category = F.coalesce(F.lower(F.trim("category")), F.lit("")).alias("category")
    return tables["products"].select("product_id", category, "stock_qty")


def _compute_affinities(tables: Tables) -> DataFrame:
    """Return the category and affinity (``liking``) per customer and ordered catalogue product."""
    ratings = (
        tables.requests("add_review", columns=[*CUSTOMER_PRODUCT_KEY, "rating"])
        .where(F.col("rating").between(*RATING_RANGE))
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(F.avg("rating").alias("stars"))
    )
    # Decimal sums do not depend on row order, which keeps the rankings deterministic.
    affinity = F.coalesce(F.col("stars") / (sum(RATING_RANGE) / 2), F.lit(1.0)).cast(
        "decimal(8,3)"
    )
    return (
        get_stored_purchases(tables)
        .distinct()
        .join(ratings, list(CUSTOMER_PRODUCT_KEY), "left")
        .join(_get_catalogue(tables), "product_id")
        .select(*CUSTOMER_PRODUCT_KEY, "category", affinity.alias("liking"))
    )


def _explode_category_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("category", F.lit(ALL_CATEGORIES))))


def _rank_in_stock_products(affinities: DataFrame, tables: Tables) -> DataFrame:
    """Return in-stock products with their affinity rank (``place``), per category and globally."""
    product_totals = affinities.groupBy("product_id").agg(
        F.sum("liking").alias("liking")
    )
    prior_affinity = F.lit(NEW_PRODUCT_AFFINITY).cast("decimal(8,3)")
    products = stage(
        _get_catalogue(tables)
        .join(product_totals, "product_id", "left")
        .withColumn("liking", F.zeroifnull("liking") + prior_affinity)
    )
    category_totals = products.groupBy("category").agg(
        F.sum("liking").alias("in_category")
    )
    affinity = F.col("liking").cast("double")
    in_stock = look_up(
        products.where(F.col("stock_qty") > 0), category_totals, "category"
    ).select(
        "product_id",
        "category",
        (-affinity).alias("least_liked_last"),
        (affinity / F.col("in_category")).alias("share_of_category"),
        (affinity / category_totals.select(F.sum("in_category")).scalar()).alias(
            "share_of_shop"
        ),
    )
    ranking = Timeline.of(
        _explode_category_scopes(in_stock),
        ["shelf"],
        ["least_liked_last", "product_id"],
    )
    return ranking.running_sums(place=F.lit(1)).drop("category", "least_liked_last")


def _aggregate_customer_preferences(affinities: DataFrame, tables: Tables) -> DataFrame:
    """Return the product count (``owned``) and total affinity (``liking``) per customer and scope."""
    customers = tables["shop_orders"].select(
        "customer_id", F.lit(ALL_CATEGORIES).alias("shelf")
    )
    return (
        _explode_category_scopes(affinities)
        .unionByName(customers.dropna(), allowMissingColumns=True)
        .groupBy("customer_id", "shelf")
        .agg(
            F.count("product_id").alias("owned"),
            F.zeroifnull(F.sum("liking")).cast("double").alias("liking"),
        )
    )
