"""Build the product version history from order lines, reviews and product updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.ratings import mean_rating, rating_aggregates
from daybook.operators.joins import look_up, union_by_name, update_rows
from daybook.operators.rows import to_outcome_rows
from daybook.operators.timeline import Timeline, assign_ids
from daybook.plans.marketplace import reviews, stock
from daybook.plans.marketplace.audit import (
    PRODUCT_UPDATED,
    TRACED_LOG,
    get_job_timestamp,
)
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

_STATE_COLUMNS = ("price", "stock_qty", "avg_rating")
# Apply all order lines first, ordered by ID, then the requests, ordered by seq.
_LOAD_ORDER = ["is_request", "source_id"]


def product_change_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply all order lines, then reviews and vendor updates, and record each product version.

    Lines that exceed the available stock are rejected and do not qualify a customer to review.
    Writes the accepted lines and reviews, the products, the audit entries and ``product_versions``.

    Returns ``product_versions``: one row per accepted change, with the product's resulting price,
    stock and rating, and the ID of the audit entry.
    """
    tables = Backlog(spark, source)
    matched_lines = tables.in_full("order_items").join(
        tables["products"], "product_id", "left_semi"
    )
    lines = stock.decide_order_lines(matched_lines, tables["products"]).where(
        "accepted"
    )
    review_results = reviews.process_review_requests(
        tables, reviews.get_all_purchases(tables, lines=lines)
    )
    updates = stock.decide_updates(tables)
    events = _build_events(lines, review_results.where("accepted"), updates)
    versions = assign_ids(
        _build_versions(events, tables),
        _LOAD_ORDER,
        F.col("user_id").isNotNull(),
        log_id=tables.last_id("audit_log"),
    )
    latest = versions.groupBy("product_id").agg(
        *[F.max_by(n, "version").alias(n) for n in _STATE_COLUMNS]
    )
    changes = Changes(
        whole={
            "order_items": lines.drop("accepted", "stock_after"),
            "products": update_rows(tables.in_full("products"), latest, "product_id"),
            "product_versions": versions.select(
                "product_id",
                "version",
                "cause",
                "source_id",
                *_STATE_COLUMNS,
                "user_id",
                "log_id",
            ),
        },
        added={
            "reviews": reviews.build_review_rows(
                review_results.where("accepted"), tables
            ),
            "audit_log": _build_audit_entries(versions),
            "outcomes": to_outcome_rows(review_results, "review_id").union(
                to_outcome_rows(updates)
            ),
        },
    )
    return publish(spark, output, changes)["product_versions"]


def _build_events(
    lines: DataFrame, accepted_reviews: DataFrame, updates: DataFrame
) -> DataFrame:
    def to_events(cause: str, df: DataFrame, key: str, *columns) -> DataFrame:
        source_columns = F.lit(cause).alias("cause"), F.col(key).alias("source_id")
        return df.select("product_id", *source_columns, *columns)

    update_columns = stock.units().alias("units"), F.col("price").alias("new_price")
    events = union_by_name(
        [
            to_events("line", lines, "order_item_id", (-stock.units()).alias("units")),
            to_events(
                "review",
                accepted_reviews,
                "seq",
                "called_at",
                "rating",
                F.lit(0).alias("units"),
            ),
            to_events("update", updates, "seq", "called_at", *update_columns),
        ]
    )
    return events.withColumn("is_request", F.col("cause") != "line")


def _build_versions(events: DataFrame, tables: Tables) -> DataFrame:
    """Return events for existing products, with the product's owner and state after each event."""
    existing_ratings = tables["reviews"].groupBy("product_id").agg(*rating_aggregates())
    initial_state = (
        tables["products"]
        .join(tables["sellers"], "vendor_id", "left")
        .join(existing_ratings, "product_id", "left")
        .select("product_id", *_STATE_COLUMNS, "user_id", "rating_sum", "rating_count")
    )
    timeline = Timeline.of(
        look_up(events, initial_state, "product_id", how="inner"),
        ["product_id"],
        _LOAD_ORDER,
    )
    running_totals = timeline.running(
        sums={
            "version": F.lit(1),
            "moved": F.col("units"),
            "uncounted": F.isnull("units").cast("int"),
            "reviews": (F.col("cause") == "review").cast("int"),
            "ratings": F.isnotnull("rating").cast("int"),
            "stars": F.col("rating"),
        },
        maxima={
            "repriced": F.when(
                F.col("cause") == "update", F.struct("source_id", "new_price")
            )
        },
    )
    avg_rating = mean_rating(
        1,
        F.col("stars") + F.zeroifnull("rating_sum"),
        F.col("ratings") + F.zeroifnull("rating_count"),
    )
    price = F.when(F.isnull("repriced"), F.col("price")).otherwise(
        F.col("repriced.new_price")
    )
    return running_totals.select(
        *["product_id", "version", "cause", "called_at", "user_id", *_LOAD_ORDER],
        price.alias("price"),
        F.when(F.col("uncounted") == 0, F.col("stock_qty") + F.col("moved")).alias(
            "stock_qty"
        ),
        F.when(F.col("reviews") == 0, F.col("avg_rating"))
        .otherwise(avg_rating)
        .alias("avg_rating"),
    )


def _build_audit_entries(versions: DataFrame) -> DataFrame:
    action, table = PRODUCT_UPDATED
    audit_columns = {
        "action": F.lit(action),
        "table_affected": F.lit(table),
        "logged_at": F.coalesce("called_at", get_job_timestamp()),
        "seq": F.when(F.col("is_request"), F.col("source_id")),
    }
    return (
        versions.dropna(subset="log_id")
        .withColumns(audit_columns)
        .select(TRACED_LOG.columns)
    )
