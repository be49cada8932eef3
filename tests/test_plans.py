"""Test the query plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from daybook.operators.joins import flag_key_exists, look_up, force_reshuffle
from daybook.plans.clinic.booking import book_with_treatment, decide_bookings
from daybook.plans.clinic.reports import billing_per_patient, treatments_by_doctor
from daybook.plans.clinic.run import clinic_run
from daybook.plans.loading.raw_rows import read_raw_rows, validate_raw_rows
from daybook.plans.marketplace.listings import orders_in_month
from daybook.plans.marketplace.orders import decide_orders, orders_with_restocks
from daybook.plans.marketplace.reports import (
    top_products,
    top_products_by_category_month,
)
from daybook.plans.marketplace.reviews import add_reviews
from daybook.plans.marketplace.run import marketplace_catch_up, marketplace_run
from daybook.plans.quality.publishing import publish_marketplace_tables
from daybook.schemas import APPOINTMENTS
from daybook.sources import output as writing
from daybook.sources.tables import Backlog, Tables
from tests.test_marketplace import write_shop_tables


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled and low skew join thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def saved_plans(spark, monkeypatch):
    """Capture the optimized plan of every DataFrame written or checkpointed during the test."""
    plans = []

    def capture_plans(target_class, method_name, get_df):
        original_method = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().optimizedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


def count_matches(pattern, plans):
    return len(re.findall(pattern, "\n".join(plans)))


def test_incremental_run_avoids_redundant_scans(spark, small_sample, saved_plans):
    marketplace_catch_up(spark, small_sample, increments=2)

    for kind, scans in [("add_payment", 1), ("add_review", 2)]:
        assert (
            count_matches(rf"= {kind}\).*\n.*Relation \[seq.*called_at", saved_plans)
            == 2 * scans
        )
    # Purchases and sales each need a full scan of order items; other scans read only higher IDs.
    assert (
        count_matches(r"Filter [^>\n]*\n.*Relation \[order_item_id", saved_plans) == 2
    )


def test_publishing_reads_back_only_failed_validation_results(
    spark, tmp_path, monkeypatch
):
    written = {}
    monkeypatch.setattr(
        writing.Changes, "write", lambda changes, *_: written.update(changes.whole)
    )
    order_items = [(key, None, 1 if key else 99) for key in range(10)]

    publish_marketplace_tables(
        spark, write_shop_tables(tmp_path, order_items=order_items)
    )

    for name in ("order_items", "quarantine_order_items"):
        staged_paths = [
            path for path in written[name].inputFiles() if "/stage-" in path
        ]
        assert spark.read.parquet(*staged_paths).count() == 1
    assert not written["quarantine_products"].inputFiles()
    assert "Join" not in get_executed_plan(written["products"])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_restocks_skip_product_join_and_assign_ids_only_to_accepted_orders(
    spark, odd, saved_plans
):
    orders_with_restocks(spark, odd)

    by_product_plan, by_request_plan, _ = (
        plan for plan in saved_plans if "RepartitionByExpression" in plan
    )
    assert re.findall(r"Join \w+, \((\w+)", by_product_plan) == ["customer_id"]
    shuffle_plan, _, _ = by_request_plan.partition("LogicalRDD")
    assert (
        re.search("Filter .*accepted", shuffle_plan)
        and "stock_after" not in shuffle_plan
    )


def test_skew_join_splits_hot_key_for_every_lookup_type(unbroadcast):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") > 9, F.col("id"))
    df = unbroadcast.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("x")
    )
    counts_df = df.groupBy("key").count()

    enriched_df = look_up(df, counts_df, "key")
    regrouped_df = enriched_df.groupBy(force_reshuffle("key")).agg(
        F.max(F.col("x") % F.col("count"))
    )
    flagged_df = flag_key_exists(df, "key", unbroadcast.range(1000), "known")

    for joined_df in (enriched_df, regrouped_df, flagged_df):
        assert "skew=true" in get_executed_plan(joined_df)


def test_report_pushes_down_kind_filter_and_prunes_request_columns(
    unbroadcast, small_sample
):
    plan = get_executed_plan(billing_per_patient(unbroadcast, small_sample))
    assert "EqualTo(kind,add_bill)" in plan
    assert "payload" not in plan and "notes" not in plan


def test_parameter_filters_are_pushed_down(unbroadcast, small_sample):
    by_doctor_plan = get_executed_plan(treatments_by_doctor(unbroadcast, small_sample))
    assert by_doctor_plan.count("EqualTo(doctor_id,1)") == 2
    assert "LessThan(order_date,2025-07-01" in get_executed_plan(
        orders_in_month(unbroadcast, small_sample)
    )


def test_top_products_apply_limit_before_shuffle(spark, small_sample):
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_products(spark, small_sample)
    )
    per_group_plan = get_executed_plan(
        top_products_by_category_month(spark, small_sample)
    )
    assert re.search("WindowGroupLimit .* Partial", per_group_plan)


def test_payload_is_parsed_once(spark, small_sample):
    tables = Tables(spark, small_sample)
    validated_df = validate_raw_rows(
        read_raw_rows(tables, APPOINTMENTS), APPOINTMENTS, tables
    )
    assert (
        get_executed_plan(validated_df.where("reason IS NULL").select("seq")).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job, table, text",
    [
        (book_with_treatment, "treatments", "notes"),
        (clinic_run, "treatments", "notes"),
        (add_reviews, "reviews", "comment_text"),
        (marketplace_run, "reviews", "comment_text"),
    ],
)
def test_long_text_column_is_shuffled_at_most_once(
    unbroadcast, small_sample, monkeypatch, job, table, text
):
    written = {}
    original_write = writing.Changes.write

    def capture_write(changes, *args):
        written.update(changes.whole | changes.added)
        original_write(changes, *args)

    monkeypatch.setattr(writing.Changes, "write", capture_write)
    job(unbroadcast, small_sample)

    plan = written[table]._jdf.queryExecution().executedPlan().initialPlan()
    nodes = [
        plan.p(index) for index in range(len(plan.numberedTreeString().splitlines()))
    ]
    nodes_with_text = [
        node.nodeName() for node in nodes if text in node.output().toString()
    ]
    assert nodes_with_text.count("Exchange") <= 1 and not any(
        "ExistingRDD" in name for name in nodes_with_text
    )


def test_first_run_skips_join_against_processed_requests(spark, small_sample):
    assert "Join" not in get_executed_plan(
        Backlog(spark, small_sample).requests("book")
    )


@pytest.mark.parametrize(
    "decide, kind", [(decide_bookings, "book"), (decide_orders, "place_order")]
)
def test_ordered_decisions_avoid_single_partition_and_cross_join(
    scattered, odd, decide, kind
):
    tables = Tables(scattered, odd)
    plan = get_executed_plan(decide(tables.requests(kind), tables))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)
