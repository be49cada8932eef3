"""Monthly vendor sales and commissions. Cancelled orders count as sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import (
    COMMISSION_RATE,
    commission,
    fits_decimal_type,
    line_value,
    coalesce_to_zero,
    total,
)
from daybook.functions.times import in_month, month_of
from daybook.operators.joins import flag_key_exists, look_up, union_by_name
from daybook.operators.rows import conform_to_table, validate_requests, to_outcome_rows
from daybook.operators.timeline import Timeline, assign_ids
from daybook.schemas import COMMISSIONS, ID, SALES, TOTAL, Field, Table
from daybook.sources.folders import list_names, resolve_output_folder, stage
from daybook.sources.ledger import CommitLog
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Backlog, Source, Tables

VENDOR_MONTH = ("vendor_id", "sales_month")

# The commissions schema plus the sequence number of the originating request.
TRACED_COMMISSIONS = COMMISSIONS.extended(Field("seq", ID))

SETTLEMENTS = Table(
    "settlements",
    Field("vendor_id", ID),
    Field("sales_month"),
    Field("line_count", "bigint"),
    Field("total_sales", TOTAL),
    Field("commission_amount", TOTAL),
    identity=list(VENDOR_MONTH),
)


def get_sales_lines(
    tables: Tables, lines: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Join order lines to their orders and products, and add ``sales_month``.

    Undated orders are excluded. ``lines`` and ``orders`` default to the full stored tables.
    """
    lines = tables["order_items"] if lines is None else lines
    orders = tables["shop_orders"] if orders is None else orders
    dated_orders = orders.where(F.col("order_date").isNotNull())
    orders_with_month = dated_orders.withColumn("sales_month", month_of("order_date"))
    return lines.join(orders_with_month, "order_id").join(
        tables["products"], "product_id"
    )


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines into ``line_count`` and ``total_sales`` per vendor and month."""
    return lines.groupBy(*VENDOR_MONTH).agg(
        F.count("*").alias("line_count"),
        coalesce_to_zero(total(line_value())).alias("total_sales"),
    )


def get_requests_with_sales(
    tables: Tables, orders: DataFrame | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Return pending commission requests with ``total_sales`` for their vendor and month.

    The total covers stored sales plus any accepted ``orders`` that precede the request.
    Pass ``stored`` to reuse precomputed monthly sales for the stored tables.
    """
    requests = tables.pending("calculate_commission")
    new_sales = F.lit(0)
    if orders is not None:
        requests = _with_new_sales(requests, orders, tables)
        new_sales = F.col("new_sales")
    stored = (
        aggregate_monthly_sales(get_sales_lines(tables)) if stored is None else stored
    )
    sales = (coalesce_to_zero("total_sales") + new_sales).alias("total_sales")
    return look_up(requests, stored, *VENDOR_MONTH).select(
        "seq", "kind", *VENDOR_MONTH, sales
    )


def _with_new_sales(
    requests: DataFrame, orders: DataFrame, tables: Tables
) -> DataFrame:
    order_sales = (
        orders.where("accepted")
        .join(
            tables["products"].select("product_id", "vendor_id").dropna(), "product_id"
        )
        .withColumns(
            {"sales_month": month_of("called_at"), "value": line_value().cast(TOTAL)}
        )
        .select("seq", *VENDOR_MONTH, "value")
    )
    timeline = Timeline.of(
        union_by_name([requests, order_sales]), VENDOR_MONTH, ["seq"]
    )
    return timeline.running_sums(new_sales=F.col("value")).where(
        F.col("kind").isNotNull()
    )


def build_amount_columns(rate: Decimal) -> dict[str, Column]:
    """Return the sales and commission expressions, cast to their storage type."""
    return {
        "total_sales": F.col("total_sales").try_cast(SALES),
        "commission_amount": commission("total_sales", rate).try_cast(SALES),
    }


def decide_commissions(
    tables: Tables,
    orders: DataFrame | None = None,
    rate: Decimal = COMMISSION_RATE,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate commission requests, adding amounts and a ``commission_id`` to accepted ones."""
    requests_with_sales = get_requests_with_sales(tables, orders, stored)
    requests = flag_key_exists(
        requests_with_sales, "vendor_id", tables["sellers"], "known"
    )
    validated = validate_requests(
        requests,
        overflow=~fits_decimal_type("total_sales", SALES),
        bad_vendor=F.col("vendor_id").isNotNull() & ~F.col("known"),
    ).withColumns(
        {
            name: F.when(F.col("accepted"), value)
            for name, value in build_amount_columns(rate).items()
        }
    )
    last_id = tables.last_id("commissions")
    return assign_ids(
        validated.drop("known"), ["seq"], F.col("accepted"), commission_id=last_id
    )


def calculate_commissions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rate: Decimal = COMMISSION_RATE,
) -> DataFrame:
    """Calculate sales and commission for each requested vendor and month.

    Repeated requests are not deduplicated: each accepted request appends a row. Writes the new
    commissions and the per-request decisions, and returns the decisions.
    """
    validated = decide_commissions(Backlog(spark, source), rate=rate)
    decisions = validated.select(
        "seq",
        *VENDOR_MONTH,
        "accepted",
        "reason",
        "commission_id",
        "total_sales",
        "commission_amount",
    )
    changes = Changes(
        whole={"decisions": decisions},
        added={
            "commissions": conform_to_table(
                TRACED_COMMISSIONS, validated.where("accepted")
            ),
            "outcomes": to_outcome_rows(validated, "commission_id"),
        },
    )
    return publish(spark, output, changes)["decisions"]


def build_commission_report(
    commissions: DataFrame, sellers: DataFrame, *leading_cols: str
) -> DataFrame:
    """Join commissions to vendor company names and sort by month, descending."""
    vendor_commissions = commissions.join(sellers, "vendor_id")
    # The secondary sort on seq spreads a skewed month across multiple partitions.
    return vendor_commissions.orderBy(F.desc_nulls_last("sales_month"), "seq").select(
        *leading_cols, "company_name", "sales_month", "total_sales", "commission_amount"
    )


def vendor_monthly_commissions(
    spark: SparkSession, source: Source, rate: Decimal = COMMISSION_RATE
) -> DataFrame:
    """Report all commission calculations for known vendors, newest month first.

    Stored commissions are reported unchanged. Pending requests are calculated at ``rate``.
    """
    tables = Tables(spark, source)
    stored = tables["commissions"].withColumnRenamed("commission_id", "seq")
    pending = get_requests_with_sales(tables).where(
        fits_decimal_type("total_sales", SALES)
    )
    calculations = union_by_name(
        [stored, pending.withColumns(build_amount_columns(rate))]
    )
    return build_commission_report(calculations, tables["sellers"])


def commission_reconciliation(
    spark: SparkSession, source: Source, rate: Decimal = COMMISSION_RATE
) -> DataFrame:
    """Reconcile commission charged against commission due for each vendor and month.

    Each request charges for sales up to its timestamp, so this reveals months that were calculated
    repeatedly, too early or never. Requests whose sales overflow the storage type are ignored.
    """
    tables = Tables(spark, source)
    sales = stage(
        get_sales_lines(tables)
        .groupBy(*VENDOR_MONTH, F.col("order_date").alias("time"))
        .agg(total(line_value()).alias("value"))
    )
    requests = tables.requests(
        "calculate_commission", columns=[*VENDOR_MONTH, "called_at"]
    )
    events = union_by_name(
        [sales, requests.drop("kind").withColumnRenamed("called_at", "time")]
    )
    # Sales have a null seq, so they sort before requests with the same timestamp.
    charges = (
        Timeline.of(events, VENDOR_MONTH, ["time", "seq"])
        .running_sums(sales=F.col("value"))
        .where(F.col("seq").isNotNull() & fits_decimal_type("sales", SALES))
        .withColumn("charge", commission("sales", rate))
        .groupBy(*VENDOR_MONTH)
        .agg(
            F.count("*").alias("calculations"),
            total("charge").alias("charged"),
            F.max_by("charge", "seq").try_cast(SALES).alias("latest_charge"),
        )
    )
    due = commission(coalesce_to_zero("sales"), rate)
    charged = coalesce_to_zero("charged")
    return (
        sales.groupBy(*VENDOR_MONTH)
        .agg(total("value").alias("sales"))
        .join(charges, list(VENDOR_MONTH), "left")
        .join(tables["sellers"], "vendor_id", "left_semi")
        .select(
            *VENDOR_MONTH,
            due.alias("commission_due"),
            F.zeroifnull("calculations").alias("calculations"),
            charged.alias("commission_charged"),
            "latest_charge",
            (charged - due).cast(TOTAL).alias("overcharged"),
        )
    )


def close_vendor_month(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: str = "2025-06",
    rate: Decimal = COMMISSION_RATE,
) -> DataFrame:
    """Write and return one month's settlement for all vendors, including those without sales.

    Rerun with the same ``output`` to include late-arriving orders. The new version supersedes
    that month's settlement in ``read_settlements``; other months are unaffected.
    """
    tables = Tables(spark, source)
    sales = aggregate_monthly_sales(
        get_sales_lines(tables).where(in_month("order_date", month))
    )
    settlement = (
        tables["sellers"]
        .join(sales, "vendor_id", "left")
        .select(
            "vendor_id",
            F.lit(month).alias("sales_month"),
            F.zeroifnull("line_count").alias("line_count"),
            coalesce_to_zero("total_sales").alias("total_sales"),
        )
        .withColumn("commission_amount", commission("total_sales", rate))
    )
    commit_log = CommitLog(
        spark, f"{resolve_output_folder(spark, output)}/{SETTLEMENTS.name}/{month}"
    )
    changes = Changes(whole={SETTLEMENTS.name: settlement})
    return publish(spark, commit_log.attempt(), changes)[SETTLEMENTS.name]


def read_settlements(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest settlement for each closed month in ``output``."""
    path = f"{output}/{SETTLEMENTS.name}"
    versions = [
        CommitLog(spark, f"{path}/{month}").folders()
        for month in list_names(spark, path)
    ]
    return union_by_name(
        Tables(spark, folders).read(SETTLEMENTS) for folders in versions or [[]]
    )
