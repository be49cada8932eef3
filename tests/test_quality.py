"""Test that quality checks and publish jobs find exactly the errors injected into synthetic data."""

import json
from decimal import Decimal

import pytest

from daybook.plans.loading import loads, upkeep
from daybook.plans.quality import checks
from daybook.plans.quality.publishing import (
    publish_clinic_tables,
    publish_marketplace_tables,
)
from daybook.schemas import DOMAINS, TABLES
from daybook.sources.output import Changes, publish
from daybook.sources.tables import Tables
from tests.support import (
    NOON,
    to_multiset,
    make_shuffled_df,
    make_request,
    to_tuples,
    write_tables,
)
from tests.test_clinic import BIRTH_DATE, write_clinic_tables
from tests.test_marketplace import write_shop_tables

LOOK_ALIKES = [
    ("ΝΙΚΟΣ.Π", "νικος.π"),
    ("søren", "soren"),
    ("Łukasz", "lukasz"),
    ("maß", "MASS"),
]


def load_row_request(seq, table, **fields):
    return make_request(seq, "load_row", target_table=table, payload=json.dumps(fields))


def prepare_source_folders(spark, source, folder, **tables):
    table_dfs = {
        name: make_shuffled_df(spark, rows, TABLES[name].schema)
        for name, rows in tables.items()
    }
    return [source, publish(spark, folder, Changes(table_dfs)).folder]


def test_required_values(spark, tmp_path):
    requests = [
        load_row_request(1, "doctors", doctor_name=""),
        load_row_request(2, "patients", patient_name=None),
        load_row_request(2, "patients", patient_name=None),
        make_request(
            3, "load_row", target_table="doctors", payload='{"doctor_name": "cut'
        ),
    ]
    assert sorted(
        to_tuples(
            checks.check_required_values(
                spark, write_clinic_tables(tmp_path, *requests)
            )
        )
    ) == [
        ("doctors", 3, "malformed", "payload"),
        ("patients", 2, "not_null", "dob"),
        ("patients", 2, "not_null", "patient_name"),
    ]


def test_values_must_fit_column_types(spark, tmp_path):
    requests = [
        load_row_request(
            1, "products", category="🌿" * 50, price="99999999.99", stock_qty="-7"
        ),
        load_row_request(
            2, "products", category="c" * 51, price="100000000", stock_qty="many"
        ),
    ]
    violations_df = checks.check_type_fit(spark, write_shop_tables(tmp_path, *requests))
    expected = [(2, "category"), (2, "price"), (2, "stock_qty")]
    assert sorted(to_tuples(violations_df, "row_id", "column_name")) == expected
    assert len(to_multiset(violations_df, "rule")) == 3


def test_primary_keys(spark, tmp_path):
    requests = [
        load_row_request(seq, "shop_orders", order_id=key)
        for seq, key in enumerate(["5", "05", "7", None])
    ]
    violations_df = checks.check_primary_keys(
        spark, write_shop_tables(tmp_path, *requests, shop_orders=[(7,)])
    )
    expected = {1: "repeated_key", 2: "stored_key", 3: "null_key"}
    assert dict(to_tuples(violations_df, "row_id", "rule")) == expected


def test_uniqueness_check_ignores_case_and_diacritics(spark, tmp_path):
    names = [name for pair in LOOK_ALIKES for name in pair] + ["soren ", None, None]
    users = [(user_id, None, name, "Customer") for user_id, name in enumerate(names)]
    violations_df = checks.check_unique_values(
        spark, write_tables(tmp_path, shop_users=users)
    )
    assert sorted(to_tuples(violations_df)) == [
        ("shop_users", n, "unique", "email") for n in (1, 3, 5, 7)
    ]


@pytest.mark.parametrize("job", [loads.load_users, loads.load_clinic_catalogues])
def test_loads_reject_duplicates_ignoring_case_and_diacritics(spark, tmp_path, job):
    existing_names, incoming_names = zip(*LOOK_ALIKES)
    fields = {"user_role": "Customer", "standard_cost": "1"}
    source = write_tables(
        tmp_path,
        shop_users=[
            (n, None, name, "Customer") for n, name in enumerate(existing_names)
        ],
        treatment_types=[
            (n, name, Decimal(1)) for n, name in enumerate(existing_names)
        ],
        requests=[
            load_row_request(
                start_seq + n, table, email=name, treatment_name=name, **fields
            )
            for start_seq, table in [(0, "shop_users"), (10, "treatment_types")]
            for n, name in enumerate([*incoming_names, "new"])
        ],
    )
    assert to_multiset(job(spark, source), "reason") == {("duplicate",): 4, (None,): 1}


def test_foreign_key_enum_and_rating_checks_cover_all_table_types(
    spark, tmp_path, output
):
    requests = [
        make_request(
            1, "add_payment", order_id=9, pay_method="Cash", payment_status="completed"
        ),
        make_request(2, "add_review", customer_id=1, product_id=None, rating=6),
        make_request(3, "add_review", customer_id=1, product_id=1, rating=None),
    ]
    source = prepare_source_folders(
        spark,
        write_shop_tables(
            tmp_path,
            *requests,
            shop_orders=[(1, 8, NOON, "Lost"), (2, None, NOON, "PLACED")],
        ),
        output,
        payments=[(4, 3, None, "UPI", "Paid"), (5, 1, None, None, None)],
        reviews=[(6, 1, 1, 0, None, NOON), (7, 1, 1, 5, None, NOON)],
    )

    assert sorted(to_tuples(checks.check_foreign_keys(spark, source))) == [
        ("payments", 4, "foreign_key", "order_id"),
        ("requests", 1, "foreign_key", "order_id"),
        ("shop_orders", 1, "foreign_key", "customer_id"),
    ]
    assert sorted(to_tuples(checks.check_enum_values(spark, source))) == [
        ("payments", 4, "enum", "payment_status"),
        ("requests", 1, "enum", "pay_method"),
        ("shop_orders", 1, "enum", "order_status"),
    ]
    assert sorted(to_tuples(checks.check_rating_range(spark, source))) == [
        ("requests", 2, "range", "rating"),
        ("reviews", 6, "range", "rating"),
    ]


def test_quarantine_cascades_to_dependent_rows(spark, tmp_path):
    source = write_clinic_tables(
        tmp_path,
        make_request(9, "add_bill", patient_id=1),
        patients=[(1, "Kept", BIRTH_DATE)],
        doctors=[(1, "d" * 101), (2, "Kept")],
        treatment_types=[
            (1, "x" * 101, Decimal(1)),
            (2, "É", Decimal(1)),
            (3, "e", Decimal(1)),
        ],
        slots=[(1, 1, NOON)],
        appointments=[(1, 1, 2, NOON, None, 1), (2, 1, 2, NOON), (3, 5, 1, NOON)],
        treatments=[(1, 1, 2, Decimal(1)), (2, 2, 2, Decimal(1))],
    )
    assert sorted(to_tuples(publish_clinic_tables(spark, source).dropna())) == [
        ("appointments", 1, "withheld_parent"),
        ("appointments", 3, "bad_reference"),
        ("billing", 9, "missing_value"),
        ("doctors", 1, "too_long"),
        ("slots", 1, "withheld_parent"),
        ("treatment_types", 1, "too_long"),
        ("treatment_types", 3, "duplicate"),
        ("treatments", 1, "withheld_parent"),
    ]


@pytest.mark.parametrize(
    "job, domain",
    [(publish_clinic_tables, "clinic"), (publish_marketplace_tables, "marketplace")],
)
def test_rows_are_published_or_quarantined_and_published_rows_pass_revalidation(
    spark, odd, output, job, domain
):
    validation_results = to_tuples(job(spark, odd, output))

    written = []
    for table in DOMAINS[domain]:
        published_df = Tables(spark, output).read(table)
        quarantined_df = spark.read.parquet(f"{output}/quarantine_{table.name}.parquet")
        assert set(table.columns) < set(quarantined_df.columns)
        written += [
            (table.name, key, None) for (key,) in to_tuples(published_df, table.key)
        ]
        written += [
            (table.name, *row) for row in to_tuples(quarantined_df, table.key, "reason")
        ]
    assert to_multiset(written) == to_multiset(validation_results)
    assert to_multiset(job(spark, output)) == to_multiset(
        [row for row in validation_results if row[2] is None]
    )


def test_quarantine_by_key_handles_duplicate_and_null_keys(spark, tmp_path, output):
    statuses = [(1, "Placed"), (1, "Lost"), (2, None), (2, None), (None, "")]
    orders = [(key, 1, NOON, status) for key, status in statuses]
    source = write_shop_tables(
        tmp_path, shop_orders=orders, order_items=[(1, 1), (2, 2), (3, None)]
    )

    validation_df = publish_marketplace_tables(spark, source, output).where(
        "table_name = 'order_items'"
    )

    def read_output(name, *columns):
        return to_multiset(spark.read.parquet(f"{output}/{name}.parquet"), *columns)

    expected_item_results = [
        (1, None),
        (1, "withheld_parent"),
        (2, None),
        (2, None),
        (3, None),
    ]
    assert to_multiset(validation_df, "row_id", "reason") == to_multiset(
        expected_item_results
    )
    assert read_output("shop_orders", "order_id") == {(2,): 2, (None,): 1}
    assert read_output("quarantine_shop_orders", "order_status") == {
        ("Placed",): 1,
        ("Lost",): 1,
    }
    assert read_output("order_items", "order_item_id") == {(2,): 1, (3,): 1}
    assert read_output("quarantine_order_items", "reason") == {("withheld_parent",): 1}
    assert not read_output("quarantine_payments", "payment_id", "reason")


def test_foreign_key_on_added_column_is_enforced(spark, tmp_path, output):
    folders = [write_clinic_tables(tmp_path), str(tmp_path / "widened")]
    upkeep.add_column(
        spark, folders[:1], folders[1], "patients", "gp_id", parent="doctors"
    )
    rows = [
        (4, "Known", BIRTH_DATE, None, None, 1),
        (5, "Lost", BIRTH_DATE, None, None, 99),
    ]
    new_patients_df = make_shuffled_df(
        spark, rows, f"{TABLES['patients'].schema}, gp_id long"
    )
    folders.append(
        publish(
            spark, str(tmp_path / "more"), Changes(added={"patients": new_patients_df})
        ).folder
    )

    violations_df = checks.check_foreign_keys(spark, folders)
    quarantined_df = publish_clinic_tables(spark, folders, output).dropna()

    assert to_tuples(violations_df) == [("patients", 5, "foreign_key", "gp_id")]
    assert to_tuples(quarantined_df) == [("patients", 5, "bad_reference")]
    output_tables = Tables(spark, output)
    assert (4, 1) in to_tuples(output_tables.in_full("patients"), "patient_id", "gp_id")
    assert [
        field.parent for field in output_tables.added_fields(TABLES["patients"])
    ] == ["doctors"]
