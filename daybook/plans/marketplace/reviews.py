"""Verified-purchase review validation and product rating aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.ratings import bad_rating, mean_rating, rating_aggregates
from daybook.operators.joins import look_up, union_by_name, update_rows
from daybook.operators.rows import conform_to_table, validate_requests, to_outcome_rows
from daybook.operators.timeline import Timeline, assign_ids
from daybook.plans.marketplace.audit import audit_log
from daybook.schemas import REVIEWS, TIME
from daybook.session import run_concurrently
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

# Rejection message for a review of a product that the customer never ordered.
NOT_PURCHASED = "Customer has not purchased this product"

CUSTOMER_PRODUCT_KEY = ("customer_id", "product_id")
RATING_COLUMNS = ("called_at", *CUSTOMER_PRODUCT_KEY, "rating")


def get_stored_purchases(tables: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Return customer-product pairs for ``lines`` (default: all), regardless of order status."""
    lines = tables["order_items"] if lines is None else lines
    return (
        lines.join(tables["shop_orders"], "order_id")
        .select(*CUSTOMER_PRODUCT_KEY)
        .dropna()
    )


def get_all_purchases(
    tables: Tables,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Union stored purchases with accepted ``orders``, each with the ``seq`` it is valid from.

    Pass ``stored`` to reuse precomputed stored purchases.
    """
    min_seq = F.lit(-(2**63))
    stored = get_stored_purchases(tables, lines) if stored is None else stored
    stored = stored.withColumn("seq", min_seq)
    return (
        stored
        if orders is None
        else stored.union(orders.where("accepted").select(*CUSTOMER_PRODUCT_KEY, "seq"))
    )


def flag_verified_purchases(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add a ``purchased`` flag: whether the customer bought the product before reviewing it.

    Purchases are deduplicated to one row per reviewed customer-product pair to avoid join fan-out.
    """
    first_purchases = (
        purchases.groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(F.min("seq").alias("bought_at"))
        .join(
            reviews.select(*CUSTOMER_PRODUCT_KEY).distinct(),
            list(CUSTOMER_PRODUCT_KEY),
            "left_semi",
        )
    )
    purchased = F.coalesce(F.col("bought_at") <= F.col("seq"), F.lit(False))
    return look_up(reviews, first_purchases, *CUSTOMER_PRODUCT_KEY).select(
        *reviews.columns, purchased.alias("purchased")
    )


def get_valid_reviews(tables: Tables) -> DataFrame:
    """Return valid reviews, with their sort key as ``seq`` and their date as ``called_at``.

    Rows from the reviews table sort first, followed by valid pending reviews from the request log.
    """
    column_mapping = {"review_id": "seq", "review_date": "called_at"}
    stored_reviews = (
        tables["reviews"]
        .withColumnsRenamed(column_mapping)
        .select("seq", *RATING_COLUMNS)
    )
    pending_reviews = _get_valid_pending_reviews(tables).withColumn(
        "seq", tables.logged_id("reviews")
    )
    return stored_reviews.unionByName(pending_reviews)


def _get_valid_pending_reviews(tables: Tables) -> DataFrame:
    """Return pending reviews that match a stored purchase, excluding out-of-range ratings."""
    requests = tables.pending("add_review", columns=RATING_COLUMNS).drop("kind")
    flagged = flag_verified_purchases(
        requests.where(~bad_rating()), get_all_purchases(tables)
    )
    return flagged.where("purchased").drop("purchased")


def decide_reviews(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Validate review requests, adding ``accepted``, ``reason`` and ``message``."""
    decisions = validate_requests(
        flag_verified_purchases(requests, purchases),
        not_purchased=~F.col("purchased"),
        bad_rating=bad_rating(),
    )
    message = F.when(~F.col("purchased"), NOT_PURCHASED)
    return decisions.withColumn("message", message).drop("purchased")


def process_review_requests(tables: Tables, purchases: DataFrame) -> DataFrame:
    """Validate all review requests and assign a ``review_id`` to the accepted ones."""
    decisions = decide_reviews(materialize(tables.requests("add_review")), purchases)
    return assign_ids(
        decisions, ["seq"], F.col("accepted"), review_id=tables.last_id("reviews")
    )


def build_review_rows(accepted_reviews: DataFrame, tables: Tables) -> DataFrame:
    """Convert accepted reviews to rows for the reviews table, including their comment text."""
    return conform_to_table(
        REVIEWS, tables.with_long_text(accepted_reviews, "add_review")
    )


def update_product_ratings(
    products: DataFrame, accepted_reviews: DataFrame, tables: Tables
) -> DataFrame:
    """Return all products, recomputing the mean over all reviews for those with a new review."""
    new_reviews = accepted_reviews.select(
        "product_id", "rating", F.lit(True).alias("is_new")
    )
    ratings = compute_updated_ratings(
        union_by_name([tables["reviews"].select("product_id", "rating"), new_reviews])
    )
    return update_rows(products, ratings, "product_id")


def compute_updated_ratings(reviews: DataFrame) -> DataFrame:
    """Compute ``avg_rating`` over all reviews of each product that has an ``is_new`` review."""
    return (
        reviews.groupBy("product_id")
        .agg(*rating_aggregates(), F.bool_or("is_new").alias("affected"))
        .where("affected")
        .select("product_id", mean_rating(1).alias("avg_rating"))
    )


def add_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Accept reviews from customers who ordered the product, and refresh its rating.

    Writes the products, new reviews, audit entries and decisions. Returns the decisions.
    """
    tables = Backlog(spark, source)
    reviews = process_review_requests(tables, get_all_purchases(tables))
    accepted_reviews = reviews.where("accepted")
    decisions = reviews.select(
        "seq",
        *CUSTOMER_PRODUCT_KEY,
        "rating",
        "accepted",
        "reason",
        "message",
        "review_id"
    )
    products = update_product_ratings(
        tables.in_full("products"), accepted_reviews, tables
    )
    changes = Changes(
        whole={"decisions": decisions, "products": products},
        added={
            "reviews": build_review_rows(accepted_reviews, tables),
            "audit_log": audit_log(tables, updates=accepted_reviews),
            "outcomes": to_outcome_rows(reviews, "review_id"),
        },
    )
    return publish(spark, output, changes)["decisions"]


def refresh_product_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = "2025-06-01",
) -> DataFrame:
    """Recompute the all-time mean rating of each product reviewed on or after ``since``.

    Writes the products and an audit entry per new review still pending in the request log. Returns
    each product's rating and a ``refreshed`` flag.
    """
    tables = Tables(spark, source)
    is_new = F.col("called_at") >= F.lit(since).cast(TIME)
    pending_reviews = materialize(_get_valid_pending_reviews(tables))
    stored_reviews = (
        tables["reviews"]
        .withColumnRenamed("review_date", "called_at")
        .select(*RATING_COLUMNS)
    )
    ratings = compute_updated_ratings(
        union_by_name([stored_reviews, pending_reviews]).withColumn("is_new", is_new)
    )
    updated_products = update_rows(
        tables.in_full("products"), ratings, "product_id", flag="refreshed"
    )
    products, audit_entries = run_concurrently(
        spark,
        lambda: materialize(updated_products),
        lambda: audit_log(tables, updates=pending_reviews.where(is_new)),
    )
    changes = Changes(
        {"products": products.drop("refreshed")}, added={"audit_log": audit_entries}
    )
    publish(spark, output, changes)
    return products.select("product_id", "avg_rating", "refreshed")


def product_rating_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each product's rating before and after every valid review."""
    tables = Tables(spark, source)
    reviews = (
        get_valid_reviews(tables)
        .join(tables["products"], "product_id")
        .select("seq", "product_id", "rating", "avg_rating")
    )
    has_rating = F.col("rating").isNotNull().cast("int")
    running_totals = Timeline.of(reviews, ["product_id"], ["seq"]).running_sums(
        review_count=F.lit(1), rating_count=has_rating, rating_sum=F.col("rating")
    )
    previous_mean = mean_rating(
        1,
        F.col("rating_sum") - F.zeroifnull("rating"),
        F.col("rating_count") - has_rating,
    )
    rating_before = F.when(F.col("review_count") == 1, F.col("avg_rating")).otherwise(
        previous_mean
    )
    return running_totals.select(
        "seq",
        "product_id",
        "rating_count",
        rating_before.alias("rating_before"),
        mean_rating(1).alias("rating_after"),
    )
