"""Load raw rows into the stored tables.

Each load appends accepted rows to its table and writes rejected rows, with their payload and
reason, to ``quarantine``. It also writes and returns ``decisions``, which holds the rejection
reason or the stored row for each request. Requests processed by an earlier load are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.joins import union_by_name
from daybook.operators.rows import to_outcome_rows
from daybook.operators.timeline import assign_ids
from daybook.plans.clinic.booking import book_slots
from daybook.plans.loading.raw_rows import (
    has_field,
    get_quarantined_rows,
    read_raw_rows,
    reject_duplicates,
    validate_raw_rows,
)
from daybook.schemas import Table
from daybook.session import run_concurrently
from daybook.sources.folders import materialize
from daybook.sources.output import Changes, publish, partition_by_month
from daybook.sources.tables import Backlog, Source, Tables


def decide_load_requests(tables: Tables, table: Table) -> DataFrame:
    """Validate the table's load requests, returning column values or a rejection reason for each."""
    is_accepted = F.col("reason").isNull()
    validated = validate_raw_rows(
        tables.undecided(read_raw_rows(tables, table)), table, tables
    ).drop("members")
    validated = reject_duplicates(validated, table, tables)
    input_columns = [name for name in table.columns if name in validated.columns]
    decisions = validated.select(
        "seq",
        "called_at",
        "target_table",
        F.when(~is_accepted, F.col("payload")).alias("payload"),
        "reason",
        *[F.when(is_accepted, F.col(name)).alias(name) for name in input_columns],
    )
    if table.key in input_columns:
        return materialize(decisions)
    return assign_ids(
        decisions, ["seq"], is_accepted, **{table.key: tables.last_id(table.name)}
    )


def append_accepted_rows(
    tables: Tables, table: Table, decisions: DataFrame
) -> DataFrame:
    """Return the stored table with the accepted rows appended."""
    return union_by_name(
        [tables.in_full(table), _select_accepted_rows(table, decisions)]
    )


def _select_accepted_rows(table: Table, decisions: DataFrame) -> DataFrame:
    return decisions.where(F.isnull("reason")).select(table.columns)


def _build_outcomes(table: Table, decisions: DataFrame) -> DataFrame:
    outcome_columns = {"kind": F.lit("load_row"), "accepted": F.isnull("reason")}
    return to_outcome_rows(decisions.withColumns(outcome_columns), table.key)


def _load(tables: Backlog, table: Table) -> Changes:
    decisions = decide_load_requests(tables, table)
    return Changes(
        whole={
            "quarantine": get_quarantined_rows(decisions),
            "decisions": decisions.select("seq", "reason", *table.columns),
        },
        added={
            table.name: _select_accepted_rows(table, decisions),
            "outcomes": _build_outcomes(table, decisions),
        },
    )


def load_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw patients without deduplication: an already registered patient is added again."""
    return publish(spark, output, _load(Backlog(spark, source), schemas.PATIENTS))[
        "decisions"
    ]


def load_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw users, rejecting duplicate email addresses (case- and accent-insensitive)."""
    return publish(spark, output, _load(Backlog(spark, source), schemas.SHOP_USERS))[
        "decisions"
    ]


def load_sellers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw vendors. An owner must be an existing user who owns no other vendor."""
    return publish(spark, output, _load(Backlog(spark, source), schemas.SELLERS))[
        "decisions"
    ]


def load_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw products, casting prices, stock and ratings exactly and validating vendor ids."""
    return publish(spark, output, _load(Backlog(spark, source), schemas.PRODUCTS))[
        "decisions"
    ]


def load_slots(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load doctors' raw slots, unbooked by default. The table is partitioned by month."""
    tables = Backlog(spark, source)
    changes = _load(tables, schemas.SLOTS)
    slots = union_by_name([tables.in_full("slots"), changes.added.pop("slots")])
    changes.whole["slots"] = partition_by_month(slots, schemas.SLOTS)
    return publish(spark, output, changes)["decisions"]


def load_appointments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import appointments with their source keys, and mark the slots they reference as booked.

    Rows in the legacy schema, which has no ``slot_id``, get null for that column.
    """
    tables = Backlog(spark, source)
    changes = _load(tables, schemas.APPOINTMENTS)
    changes.whole["slots"] = book_slots(
        tables.in_full("slots"), changes.added["appointments"]
    )
    return publish(spark, output, changes)["decisions"]


def load_clinic_catalogues(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw doctors and treatment types. Treatment names must be unique, ignoring case and accents."""
    tables = Backlog(spark, source)
    doctor_decisions, type_decisions = run_concurrently(
        spark,
        lambda: decide_load_requests(tables, schemas.DOCTORS),
        lambda: decide_load_requests(tables, schemas.TREATMENT_TYPES),
    )
    all_decisions = union_by_name([doctor_decisions, type_decisions])
    decisions_by_table = {
        schemas.DOCTORS: doctor_decisions,
        schemas.TREATMENT_TYPES: type_decisions,
    }
    appends = {
        table.name: _select_accepted_rows(table, df)
        for table, df in decisions_by_table.items()
    }
    appends["outcomes"] = union_by_name(
        _build_outcomes(table, df) for table, df in decisions_by_table.items()
    )
    overwrites = {
        "quarantine": get_quarantined_rows(all_decisions),
        "decisions": all_decisions.select(
            "seq",
            "target_table",
            "reason",
            F.coalesce("doctor_id", "treatment_type_id").alias("new_id"),
            F.coalesce("doctor_name", "treatment_name").alias("entry_name"),
            "specialty",
            "standard_cost",
        ),
    }
    return publish(spark, output, Changes(overwrites, appends))["decisions"]


def merge_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert raw orders: inserts fill in defaults, and updates change only the provided fields.

    Writes the quarantine table and the orders, the latter partitioned by month. Returns the orders
    with an ``applied_rows`` count. The merge is idempotent when replaying the same requests.
    """
    tables = Tables(spark, source)
    table = schemas.SHOP_ORDERS
    value_columns = table.columns[1:]
    seq_columns = {
        f"{name}_given_at": F.when(has_field(name), F.col("seq"))
        for name in value_columns
    }
    validated = validate_raw_rows(
        read_raw_rows(tables, table), table, tables
    ).withColumns(seq_columns)
    validated = materialize(validated.drop("members"))

    # Per order and column, take the latest provided value, falling back to the first row's default.
    aggregations = [F.count("*").alias("applied")]
    for name in value_columns:
        is_provided = F.count(f"{name}_given_at") > 0
        latest_value = F.when(is_provided, F.max_by(name, f"{name}_given_at"))
        aggregations.append(is_provided.alias(f"{name}_given"))
        aggregations.append(
            latest_value.otherwise(F.min_by(name, "seq")).alias(f"{name}_new")
        )
    upserts = validated.where(F.isnull("reason")).groupBy("order_id").agg(*aggregations)

    def merge_column(name: str) -> Column:
        use_new_value = F.isnull("stored") | F.col(f"{name}_given")
        return F.when(use_new_value, F.col(f"{name}_new")).otherwise(F.col(name))

    existing_orders = tables.in_full(table)
    orders = materialize(
        existing_orders.withColumn("stored", F.lit(True))
        .join(upserts, "order_id", "full")
        .withColumns({name: merge_column(name) for name in value_columns})
        .select(*existing_orders.columns, F.zeroifnull("applied").alias("applied_rows"))
    )
    partitioned = partition_by_month(orders.drop("applied_rows"), table)
    publish(
        spark,
        output,
        Changes(
            {"shop_orders": partitioned, "quarantine": get_quarantined_rows(validated)}
        ),
    )
    return orders.select(*table.columns, "applied_rows")
