"""Check that every job with an exact result matches its reference SQL in schema and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.plans.clinic import billing, booking, patients
from daybook.plans.clinic import listings as clinic_listings
from daybook.plans.clinic import reports as clinic_reports
from daybook.plans.clinic import run as clinic
from daybook.plans.clinic import sql as clinic_sql
from daybook.plans.loading import loads, upkeep
from daybook.plans.loading import sql as loading_sql
from daybook.plans.marketplace import (
    audit,
    baskets,
    commissions,
    orders,
    payments,
    reviews,
    stock,
    versions,
)
from daybook.plans.marketplace import listings as shop_listings
from daybook.plans.marketplace import reports as shop_reports
from daybook.plans.marketplace import run as marketplace
from daybook.plans.marketplace import sql as shop_sql
from daybook.plans.quality import checks, publishing, screening
from daybook.plans.quality import sql as quality_sql
from daybook.streaming import clinic as clinic_streams
from daybook.streaming import intake
from daybook.streaming import marketplace as shop_streams
from daybook.streaming import sql as stream_sql
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    clinic.clinic_run: clinic_sql.BILLING_AFTER_ALL_REQUESTS,
    clinic.clinic_resume: clinic_sql.APPOINTMENTS_AFTER_BOOKING,
    clinic.clinic_catch_up: clinic_sql.BILL_HISTORIES,
    booking.book_appointments: clinic_sql.PLAIN_BOOKING_DECISIONS,
    booking.book_with_treatment: clinic_sql.TREATMENT_BOOKING_DECISIONS,
    booking.book_next_free_slot: clinic_sql.NEXT_FREE_SLOT_DECISIONS,
    booking.mark_slots_booked: clinic_sql.SLOTS_MARKED_BOOKED,
    booking.backfill_slot_ids: clinic_sql.BACKFILLED_SLOT_IDS,
    billing.generate_bills: clinic_sql.BILL_DECISIONS,
    billing.refresh_bills: clinic_sql.REFRESHED_BILLS,
    patients.duplicate_patient_groups: clinic_sql.PATIENT_GROUPS,
    clinic_reports.appointment_details: clinic_sql.APPOINTMENT_DETAILS,
    clinic_reports.billing_per_patient: clinic_sql.BILLING_PER_PATIENT,
    clinic_reports.treatments_by_doctor: clinic_sql.TREATMENTS_BY_DOCTOR,
    clinic_reports.slot_conflicts: clinic_sql.SLOT_CONFLICTS,
    clinic_reports.doctor_utilisation: clinic_sql.DOCTOR_UTILISATION,
    clinic_reports.billing_reconciliation: clinic_sql.BILLING_RECONCILIATION,
    clinic_reports.patient_cost_history: clinic_sql.PATIENT_COST_HISTORY,
    clinic_reports.treatment_cost_variance: clinic_sql.TREATMENT_COST_VARIANCE,
    clinic_reports.unmet_booking_demand: clinic_sql.UNMET_BOOKING_DEMAND,
    clinic_reports.leaked_slots: clinic_sql.LEAKED_SLOTS,
    clinic_reports.repeated_treatments: clinic_sql.REPEATED_TREATMENTS,
    marketplace.marketplace_run: shop_sql.COMMISSIONS_AFTER_ALL_REQUESTS,
    marketplace.marketplace_resume: shop_sql.TRADE_PER_PRODUCT,
    marketplace.marketplace_catch_up: shop_sql.OUTCOMES_OF_ALL_REQUESTS,
    versions.product_change_log: shop_sql.PRODUCT_VERSIONS,
    marketplace.audit_trail: shop_sql.AUDIT_TRAIL,
    orders.place_orders: shop_sql.ORDER_DECISIONS,
    orders.orders_with_restocks: shop_sql.ORDER_DECISIONS_WITH_RESTOCKS,
    orders.double_deduction_impact: shop_sql.DOUBLE_DEDUCTION_IMPACT,
    orders.stockout_losses: shop_sql.STOCKOUT_LOSSES,
    stock.deduct_stock: shop_sql.LINE_DECISIONS,
    stock.apply_product_updates: shop_sql.UPDATED_PRODUCTS,
    payments.record_payments: shop_sql.PAYMENT_DECISIONS,
    payments.place_and_pay_orders: shop_sql.CHECKOUT_DECISIONS,
    reviews.add_reviews: shop_sql.REVIEW_DECISIONS,
    reviews.refresh_product_ratings: shop_sql.REFRESHED_RATINGS,
    reviews.product_rating_history: shop_sql.RATING_HISTORY,
    commissions.calculate_commissions: shop_sql.COMMISSION_DECISIONS,
    commissions.close_vendor_month: shop_sql.MONTH_SETTLEMENT,
    audit.audit_product_updates: shop_sql.PRODUCT_UPDATE_LOG,
    shop_reports.top_products: shop_sql.TOP_PRODUCTS,
    commissions.vendor_monthly_commissions: shop_sql.COMMISSION_REPORT,
    shop_reports.top_customers: shop_sql.TOP_CUSTOMERS,
    shop_reports.product_vendor_ratings: shop_sql.PRODUCT_VENDOR_RATINGS,
    shop_reports.order_payment_reconciliation: shop_sql.ORDER_PAYMENT_RECONCILIATION,
    shop_reports.vendor_scorecard: shop_sql.VENDOR_SCORECARD,
    shop_reports.top_products_by_category_month: shop_sql.TOP_PRODUCTS_BY_CATEGORY_MONTH,
    shop_reports.stock_cover: shop_sql.STOCK_COVER,
    commissions.commission_reconciliation: shop_sql.COMMISSION_RECONCILIATION,
    baskets.products_bought_together: shop_sql.PRODUCT_PAIRS,
    loads.load_patients: loading_sql.PATIENT_LOAD,
    loads.load_clinic_catalogues: loading_sql.CATALOGUE_LOAD,
    loads.load_slots: loading_sql.SLOT_LOAD,
    loads.load_appointments: loading_sql.APPOINTMENT_LOAD,
    loads.load_users: loading_sql.USER_LOAD,
    loads.load_sellers: loading_sql.SELLER_LOAD,
    loads.load_products: loading_sql.PRODUCT_LOAD,
    loads.merge_orders: loading_sql.MERGED_ORDERS,
    upkeep.export_tables: loading_sql.EXPORT_SUMMARY,
    checks.check_required_values: quality_sql.MISSING_VALUES,
    checks.check_primary_keys: quality_sql.KEY_VIOLATIONS,
    checks.check_unique_values: quality_sql.UNIQUE_VIOLATIONS,
    checks.check_foreign_keys: quality_sql.ORPHANS,
    checks.check_enum_values: quality_sql.ENUM_VIOLATIONS,
    checks.check_rating_range: quality_sql.RATINGS_OUT_OF_RANGE,
    checks.check_type_fit: quality_sql.TYPE_VIOLATIONS,
    screening.route_rejects: quality_sql.ROUTED_REQUESTS,
    screening.control_totals: quality_sql.CONTROL_TOTALS,
    publishing.publish_clinic_tables: quality_sql.CLINIC_PUBLICATION,
    publishing.publish_marketplace_tables: quality_sql.MARKETPLACE_PUBLICATION,
    intake.stream_request_intake: stream_sql.REQUESTS_PER_KIND_AND_DAY,
    clinic_streams.stream_slot_booking: stream_sql.BOOKING_DECISIONS,
    clinic_streams.stream_bill_totals: stream_sql.PATIENT_TOTALS,
    shop_streams.stream_stock_admission: stream_sql.LINE_DECISIONS,
    shop_streams.stream_product_ratings: stream_sql.RATING_TALLIES,
    shop_streams.stream_product_audit: stream_sql.PRODUCT_UPDATE_LOG,
    shop_streams.stream_vendor_commissions: stream_sql.VENDOR_MONTH_TOTALS,
    shop_streams.stream_order_payments: stream_sql.ORDER_PAYMENT_PAIRS,
    upkeep.read_table: loading_sql.ALL_TREATMENTS,
    upkeep.preview_raw_rows: loading_sql.TYPED_RAW_PATIENTS,
    upkeep.table_after_load: loading_sql.DOCTORS_AFTER_LOAD,
    upkeep.complete_raw_rows: loading_sql.RAW_ORDERS_WITH_DEFAULTS,
    clinic_listings.numbered_bills: clinic_sql.NUMBERED_BILLS,
    clinic_listings.booked_treatments: clinic_sql.BOOKED_TREATMENTS,
    shop_listings.repriced_products: shop_sql.REPRICED_PRODUCTS,
    upkeep.add_column: loading_sql.APPOINTMENTS_WITH_BILL_COLUMN,
    upkeep.write_table: loading_sql.ORDERS_WITH_MONTH,
    clinic_listings.patient_directory: clinic_sql.PATIENT_DIRECTORY,
    shop_listings.orders_with_status: shop_sql.DELIVERED_ORDERS,
    clinic_listings.requested_free_slots: clinic_sql.REQUESTED_FREE_SLOTS,
    shop_listings.orders_in_month: shop_sql.ORDERS_IN_MONTH,
    clinic_listings.appointments_without_slot: clinic_sql.APPOINTMENTS_WITHOUT_SLOT,
    shop_listings.opening_stock_verdicts: shop_sql.OPENING_STOCK_VERDICTS,
    clinic_listings.patient_charges: clinic_sql.PATIENT_CHARGES,
    shop_listings.vendor_sales_lines: shop_sql.VENDOR_SALES_LINES,
    clinic_listings.patient_bills: clinic_sql.PATIENT_BILLS,
    shop_listings.order_quotes: shop_sql.ORDER_QUOTES,
    shop_listings.review_eligibility: shop_sql.REVIEW_ELIGIBILITY,
    shop_listings.gross_sales: shop_sql.GROSS_SALES,
    shop_listings.purchase_count: shop_sql.PURCHASE_COUNT,
    shop_listings.mean_ratings: shop_sql.MEAN_RATINGS,
    shop_reports.units_sold: shop_sql.UNITS_SOLD,
    shop_reports.customer_spending: shop_sql.CUSTOMER_SPENDING,
    shop_reports.sales_ranking: shop_sql.SALES_RANKING,
    clinic_listings.costliest_patients: clinic_sql.COSTLIEST_PATIENTS,
    clinic_listings.first_free_slots: clinic_sql.FIRST_FREE_SLOTS,
    clinic_listings.patient_costs: clinic_sql.PATIENT_COSTS,
    clinic_listings.bill_notices: clinic_sql.BILL_NOTICES,
    shop_listings.orders_per_month: shop_sql.ORDERS_PER_MONTH,
    shop_listings.stock_snapshot: shop_sql.STOCK_SNAPSHOT,
    shop_listings.order_commissions: shop_sql.ORDER_COMMISSIONS,
    shop_listings.line_commissions: shop_sql.LINE_COMMISSIONS,
    clinic_listings.billable_costs: clinic_sql.BILLABLE_COSTS,
}

ORDERED_JOBS = {
    shop_reports.top_products,
    shop_reports.top_customers,
    shop_reports.product_vendor_ratings,
    shop_reports.sales_ranking,
    commissions.vendor_monthly_commissions,
    clinic_listings.costliest_patients,
}


# Maps each dataset fixture to the Spark session fixture used to process it.
SESSION_FIXTURE_BY_DATASET = {"sample": "spark", "odd": "scattered", "empty": "spark"}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently because small jobs mostly wait."""

    def run_job(job, session, folder):
        return job(session, folder).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    get_fixture = request.getfixturevalue
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job,
            case["job"],
            get_fixture(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
            get_fixture(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, results, job, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_JOB[job])
    assert_tables_equal(
        results[job, tables].result(), expected, ordered=job in ORDERED_JOBS
    )
