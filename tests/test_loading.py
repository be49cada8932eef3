"""Tests for the output written by the load, screening and export jobs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.plans.loading import loads, upkeep
from daybook.plans.marketplace.stock import apply_product_updates
from daybook.plans.quality.screening import route_rejects
from daybook.schemas import REQUESTS, STORED_TABLES, TABLES
from daybook.sources.tables import Tables
from tests.support import to_multiset, make_request, to_tuples, write_tables


def list_subfolders(folder):
    return {entry.name for entry in Path(folder).iterdir() if entry.is_dir()}


@pytest.mark.parametrize(
    "job, name",
    [
        (loads.load_patients, "patients"),
        (loads.load_slots, "slots"),
        (loads.load_appointments, "appointments"),
        (loads.load_users, "shop_users"),
        (loads.load_sellers, "sellers"),
        (loads.load_products, "products"),
    ],
)
def test_each_raw_row_is_appended_or_quarantined(
    spark, odd, odd_rows, output, job, name
):
    decisions = to_tuples(
        job(spark, odd, output), "seq", "reason", *TABLES[name].columns
    )

    payloads = {row["seq"]: row.get("payload") for row in odd_rows["requests"]}
    accepted = [row[2:] for row in decisions if row[1] is None]
    rejected = [(seq, payloads[seq], reason) for seq, reason, *_ in decisions if reason]
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet")
    assert accepted and rejected
    assert to_multiset(Tables(spark, odd, output)[name]) == to_multiset(
        Tables(spark, odd)[name]
    ) + to_multiset(accepted)
    assert to_multiset(quarantine_df, "seq", "payload", "reason") == to_multiset(
        rejected
    )


def test_both_catalogues_are_written(spark, odd, output):
    accepted_df = loads.load_clinic_catalogues(spark, odd, output).where(
        F.isnull("reason")
    )
    for name in ("doctors", "treatment_types"):
        inserted_df = Tables(spark, odd, output)[name].exceptAll(
            Tables(spark, odd)[name]
        )
        expected_df = accepted_df.where(F.col("target_table") == name)
        assert to_multiset(inserted_df, *inserted_df.columns[:2]) == to_multiset(
            expected_df, "new_id", "entry_name"
        )


def test_imported_appointments_book_their_slots(spark, small_sample, output):
    referenced_slots = set(
        to_tuples(loads.load_appointments(spark, small_sample, output), "slot_id")
    ) - {(None,)}
    booked_before, booked_after = (
        set(to_tuples(Tables(spark, folder)["slots"].where("is_booked"), "slot_id"))
        for folder in (small_sample, output)
    )
    assert booked_after == booked_before | referenced_slots != booked_before


def test_merge_orders_is_idempotent(spark, odd, output):
    first_run_df = loads.merge_orders(spark, odd, output)
    second_run_df = loads.merge_orders(spark, [odd, output])
    assert to_multiset(second_run_df) == to_multiset(first_run_df)
    assert "part_month=2025-06" in list_subfolders(f"{output}/shop_orders.parquet")


def test_every_request_is_routed_once_with_all_its_columns(spark, odd, output):
    route_rejects(spark, odd, output)

    valid_df = Tables(spark, output)["requests"]
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet").select(
        REQUESTS.columns
    )
    assert to_multiset(valid_df) + to_multiset(quarantine_df) == to_multiset(
        Tables(spark, odd)["requests"].distinct()
    )
    assert {"part_kind=book", "part_kind=other"} <= list_subfolders(
        f"{output}/requests.parquet"
    )


def test_export_round_trips_and_overwrites_previous_export(
    spark, odd, small_sample, output
):
    upkeep.export_tables(spark, small_sample, output)
    upkeep.export_tables(spark, odd, output)

    exported = upkeep.read_export(spark, output)
    for table in STORED_TABLES:
        expected = pq.read_table(f"{odd}/{table.name}.parquet")
        actual_df = exported.as_stored(table)
        assert actual_df.toArrow().schema.types == expected.schema.types
        assert to_multiset(actual_df) == to_multiset(expected)
    assert [os.path.basename(folder) for folder in exported.folders] == [
        "clinic",
        "marketplace",
    ]


def test_stock_exceeding_int32_is_written_without_overflow(spark, tmp_path, output):
    restock = make_request(1, "update_product", product_id=1, quantity=2**31 - 1)
    products = [{"product_id": 1, "stock_qty": 2**31 - 1}]
    source = write_tables(tmp_path / "source", products=products, requests=[restock])

    apply_product_updates(spark, source, output)

    rewritten_df = upkeep.write_table(spark, output, table="products")
    assert to_tuples(rewritten_df, "stock_qty") == [(2**32 - 2,)]


def test_adding_duplicate_column_raises(spark, odd):
    with pytest.raises(ValueError):
        upkeep.add_column(spark, odd, column="Slot_Id")
