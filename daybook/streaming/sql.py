"""DuckDB reference queries for the streaming jobs' final results, used to test the Spark jobs."""

from daybook.plans.clinic import sql as clinic
from daybook.plans.marketplace import sql as marketplace

REQUESTS_PER_KIND_AND_DAY = """
SELECT kind, called_at::DATE AS call_date,
    count(DISTINCT seq) AS request_count,
    count(DISTINCT seq) FILTER (received_at > called_at + INTERVAL 1 HOUR) AS late_count,
    max(seq) AS last_seq
FROM requests
GROUP BY ALL
"""

BOOKING_DECISIONS = clinic.BOOKING_DECISIONS_BY_ARRIVAL

PATIENT_TOTALS = """
SELECT patient_id, count(*) AS treatment_count, sum(treatment_cost) AS lifetime_cost,
    abs(lifetime_cost) <= 99999999.99 AS fits_bill
FROM treatments JOIN appointments USING (appointment_id)
GROUP BY patient_id
"""

LINE_DECISIONS = f"SELECT * EXCLUDE (message) FROM ({marketplace.LINE_DECISIONS})"

RATING_TALLIES = marketplace.RATING_TALLIES

PRODUCT_UPDATE_LOG = (
    f"SELECT * EXCLUDE (log_id) FROM ({marketplace.PRODUCT_UPDATE_LOG})"
)

VENDOR_MONTH_TOTALS = marketplace.VENDOR_MONTH_TOTALS

ORDER_PAYMENT_PAIRS = """
SELECT DISTINCT p.seq AS payment_seq, p.order_seq, o.customer_id, o.product_id, p.amount,
    p.payment_status, date_sub('second', o.called_at, p.called_at) AS wait_seconds
FROM requests p JOIN requests o ON o.seq = p.order_seq
WHERE p.kind = 'add_payment' AND o.kind = 'place_order'
    AND p.called_at BETWEEN o.called_at AND o.called_at + INTERVAL 24 HOURS
"""
