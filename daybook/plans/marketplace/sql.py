"""DuckDB reference queries that tests use to verify the marketplace Spark jobs."""

_METHODS = "('card', 'upi', 'cod', 'wallet')"


def _build_running_stock_cte(name: str = "walk", deductions: int = 1) -> str:
    """Build a recursive CTE that tracks each product's stock and price across its ``moves``."""
    return f"""
{name} (product_id, turn, seq, short, stock_after, price) AS (
    SELECT product_id, 0::BIGINT, NULL::BIGINT, false, stock_qty::BIGINT, price FROM products
    UNION ALL
    SELECT m.product_id, m.turn, m.seq,
        m.kind = 'place_order' AND (w.stock_after < m.quantity) IS TRUE,
        CASE
            WHEN m.kind = 'update_product' THEN w.stock_after + m.quantity
            WHEN m.bad_customer OR w.stock_after < m.quantity THEN w.stock_after
            ELSE w.stock_after - {deductions}::BIGINT * m.quantity
        END,
        if(m.kind = 'update_product', m.price, w.price)
    FROM {name} w JOIN moves m ON m.product_id = w.product_id AND m.turn = w.turn + 1
)"""


def _build_order_ctes(kinds: str = "'place_order'") -> str:
    return f"""
RECURSIVE moves AS MATERIALIZED (
    SELECT *,
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT user_id FROM shop_users)
            AS bad_customer,
        product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
            AS bad_product,
        row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn
    FROM (
        SELECT DISTINCT seq, kind, called_at, customer_id, product_id, quantity, price
        FROM requests
        WHERE kind IN ({kinds})
    )
), {_build_running_stock_cte()},
judged_orders AS (
    SELECT seq, called_at, customer_id, m.product_id, quantity, bad_customer, stock_after,
        CASE
            WHEN short THEN 'insufficient_stock'
            WHEN bad_customer THEN 'bad_customer'
            WHEN bad_product THEN 'bad_product'
        END AS reason,
        reason IS NULL AS accepted,
        if(accepted, walk.price, NULL) AS item_price
    FROM moves m LEFT JOIN walk USING (seq)
    WHERE kind = 'place_order'
),
placed AS (
    SELECT *,
        if(accepted, row_number() OVER (PARTITION BY accepted ORDER BY seq), NULL) AS nth,
        nth + (SELECT coalesce(max(order_id), 0) FROM shop_orders) AS order_id
    FROM judged_orders
)"""


_PURCHASES = """
purchases AS (
    SELECT DISTINCT customer_id, product_id FROM shop_orders JOIN order_items USING (order_id)
)"""

_REVIEWS = f"""{_PURCHASES},
reviews AS (
    SELECT DISTINCT seq, called_at, customer_id, product_id, rating
    FROM requests JOIN purchases USING (customer_id, product_id)
    WHERE kind = 'add_review' AND coalesce(rating, 1) BETWEEN 1 AND 5
)"""

_COMPLETED_PAYMENTS = f"""
completed AS (
    SELECT DISTINCT seq, order_id, amount
    FROM requests
    WHERE kind = 'add_payment' AND order_seq IS NULL AND lower(payment_status) = 'completed'
        AND (pay_method IS NULL OR lower(pay_method) IN {_METHODS})
)"""

_BAD_PAYMENT_ENUM = f"""(
    lower(pay_method) NOT IN {_METHODS}
    OR lower(payment_status) NOT IN ('pending', 'completed', 'failed')
)"""

_SALES = """
sales AS (
    SELECT vendor_id, strftime(order_date, '%Y-%m') AS sales_month, count(*) AS lines,
        coalesce(sum(quantity::BIGINT * item_price), 0) AS sold
    FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)"""


def _build_mean_rating_sql(scale: int, over_clause: str = "") -> str:
    """Build SQL for the mean ``rating``, using integer division to round half up exactly once."""
    rating_sum = f"sum(rating) {over_clause}"
    rating_count = f"count(rating) {over_clause}"
    scaled_mean = f"(({10 ** (scale + 1)} * {rating_sum} // nullif({rating_count}, 0) + 5) // 10)::BIGINT"
    return f"({scaled_mean} * {10**-scale:.{scale}f})::DECIMAL({scale + 1}, {scale})"


ORDER_DECISIONS = f"""
WITH {_build_order_ctes()}
SELECT seq, accepted, reason,
    if(reason = 'insufficient_stock', 'Insufficient stock', NULL) AS message,
    order_id,
    nth + (SELECT coalesce(max(order_item_id), 0) FROM order_items) AS order_item_id,
    item_price, stock_after
FROM placed
"""

ORDER_DECISIONS_WITH_RESTOCKS = f"""
WITH {_build_order_ctes("'place_order', 'update_product'")}
SELECT seq, accepted, reason, item_price, stock_after FROM placed
"""

TRADE_PER_PRODUCT = f"""
WITH {_build_order_ctes()}
SELECT product_id,
    if(count(seq) = 0, stock_qty, arg_max_null(stock_after, seq)) AS closing_stock,
    count(order_id) AS new_orders,
    coalesce(sum(quantity) FILTER (accepted), 0)::BIGINT AS new_units,
    max(order_id) AS last_order_id
FROM products LEFT JOIN placed USING (product_id)
GROUP BY product_id, stock_qty
"""

DOUBLE_DEDUCTION_IMPACT = f"""
WITH {_build_order_ctes()}, {_build_running_stock_cte("twice", deductions=2)}
SELECT product_id,
    count(*) FILTER (NOT once.short AND NOT bad_customer) AS accepted_once,
    arg_max_null(once.stock_after, turn) AS closing_once,
    count(*) FILTER (NOT twice.short AND NOT bad_customer) AS accepted_twice,
    arg_max_null(twice.stock_after, turn) AS closing_twice
FROM walk AS once JOIN twice USING (product_id, turn) LEFT JOIN moves USING (product_id, turn)
GROUP BY product_id
"""

STOCKOUT_LOSSES = f"""
WITH {_build_order_ctes()},
demand AS (
    SELECT *, min(seq) FILTER (NOT accepted) OVER (PARTITION BY product_id) AS first_refusal
    FROM placed
    WHERE NOT bad_customer
)
SELECT product_id, vendor_id,
    min(called_at) FILTER (seq = first_refusal) AS first_refused_at,
    count(*) FILTER (NOT accepted) AS refused_requests,
    (sum(quantity) FILTER (NOT accepted))::BIGINT AS refused_units,
    (refused_units * price)::DECIMAL(38, 2) AS lost_sales,
    count(*) FILTER (accepted AND seq > first_refusal) AS accepted_afterwards
FROM demand JOIN products USING (product_id)
WHERE first_refusal IS NOT NULL
GROUP BY product_id, vendor_id, price
"""

LINE_DECISIONS = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT order_item_id AS seq, 'place_order' AS kind, product_id, quantity, item_price AS price,
        false AS bad_customer,
        row_number() OVER (PARTITION BY product_id ORDER BY order_item_id) AS turn
    FROM order_items
), {_build_running_stock_cte()}
SELECT seq AS order_item_id, moves.product_id, short IS NOT TRUE AS accepted,
    if(short, 'Insufficient stock', NULL) AS message, stock_after
FROM moves LEFT JOIN walk USING (seq)
"""

UPDATED_PRODUCTS = f"""
WITH {_build_order_ctes("'update_product'")}
SELECT product_id, vendor_id, product_name, walk.price, stock_after AS stock_qty, category,
    avg_rating, turn AS update_count
FROM products JOIN walk USING (product_id)
QUALIFY turn = max(turn) OVER (PARTITION BY product_id)
"""

CHECKOUT_DECISIONS = f"""
WITH {_build_order_ctes()},
judged AS (
    SELECT DISTINCT r.seq, placed.order_id, amount,
        CASE
            WHEN {_BAD_PAYMENT_ENUM} THEN 'bad_enum'
            WHEN placed.order_id IS NULL THEN 'bad_order'
        END AS reason
    FROM requests r LEFT JOIN placed ON placed.seq = r.order_seq AND placed.seq < r.seq
    WHERE kind = 'add_payment' AND order_seq IS NOT NULL
)
SELECT seq, reason,
    if(reason IS NULL, row_number() OVER (PARTITION BY reason ORDER BY seq), NULL) AS payment_id,
    if(reason IS NULL, order_id, NULL) AS order_id,
    amount
FROM judged
"""

PAYMENT_DECISIONS = f"""
WITH judged AS (
    SELECT DISTINCT seq, order_id, amount, pay_method, payment_status,
        CASE
            WHEN {_BAD_PAYMENT_ENUM} THEN 'bad_enum'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
                THEN 'bad_order'
        END AS reason
    FROM requests
    WHERE kind = 'add_payment' AND order_seq IS NULL
),
words (word) AS (SELECT unnest(['Card', 'UPI', 'COD', 'Wallet', 'Pending', 'Completed', 'Failed']))
SELECT seq, reason IS NULL AS accepted, reason,
    if(accepted, row_number() OVER (PARTITION BY reason ORDER BY seq), NULL) AS payment_id,
    order_id, amount, method.word AS pay_method, status.word AS payment_status
FROM judged
LEFT JOIN words method ON reason IS NULL AND lower(method.word) = lower(judged.pay_method)
LEFT JOIN words status ON reason IS NULL AND lower(status.word) = lower(judged.payment_status)
"""

REVIEW_ELIGIBILITY = f"""
WITH {_PURCHASES}
SELECT DISTINCT seq, customer_id, product_id, purchases.product_id IS NOT NULL AS purchased
FROM requests LEFT JOIN purchases USING (customer_id, product_id)
WHERE kind = 'add_review'
"""

REVIEW_DECISIONS = f"""
WITH {_PURCHASES},
judged AS (
    SELECT DISTINCT seq, customer_id, product_id, rating,
        CASE
            WHEN purchases.product_id IS NULL THEN 'not_purchased'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        END AS reason
    FROM requests LEFT JOIN purchases USING (customer_id, product_id)
    WHERE kind = 'add_review'
)
SELECT seq, customer_id, product_id, rating, reason IS NULL AS accepted, reason,
    if(reason = 'not_purchased', 'Customer has not purchased this product', NULL) AS message,
    if(accepted, row_number() OVER (PARTITION BY reason ORDER BY seq), NULL) AS review_id
FROM judged
"""

VALID_REVIEWS = f"WITH {_REVIEWS} FROM reviews"

REFRESHED_RATINGS = f"""
WITH {_REVIEWS}
SELECT product_id,
    if(max(called_at) >= '2025-06-01', {_build_mean_rating_sql(1)}, products.avg_rating) AS avg_rating,
    (max(called_at) >= '2025-06-01') IS TRUE AS refreshed
FROM products LEFT JOIN reviews USING (product_id)
GROUP BY product_id, products.avg_rating
"""

RATING_HISTORY = f"""
WITH {_REVIEWS},
history AS (
    SELECT seq, product_id, avg_rating, count(rating) OVER so_far AS rating_count,
        {_build_mean_rating_sql(1, "OVER so_far")} AS rating_after
    FROM reviews JOIN products USING (product_id)
    WINDOW so_far AS (PARTITION BY product_id ORDER BY seq)
)
SELECT seq, product_id, rating_count,
    lag(rating_after, 1, avg_rating) OVER (PARTITION BY product_id ORDER BY seq) AS rating_before,
    rating_after
FROM history
"""

RATING_TALLIES = f"""
WITH {_REVIEWS}
SELECT product_id, count(*) AS review_count, count(rating) AS rating_count, {_build_mean_rating_sql(1)} AS avg_rating
FROM reviews SEMI JOIN products USING (product_id)
GROUP BY product_id
"""

MEAN_RATINGS = f"""
WITH {_REVIEWS}
SELECT product_id, count(rating) AS rating_count, {_build_mean_rating_sql(4)} AS mean_rating
FROM reviews
GROUP BY product_id
"""

PRODUCT_VENDOR_RATINGS = f"""
WITH {_REVIEWS}
SELECT product_id, product_name, company_name AS vendor_name, {_build_mean_rating_sql(2)} AS average_rating
FROM reviews JOIN products USING (product_id) JOIN sellers USING (vendor_id)
GROUP BY ALL
ORDER BY average_rating DESC NULLS LAST, product_id
"""

COMMISSION_DECISIONS = f"""
WITH {_SALES},
judged AS (
    SELECT DISTINCT seq, vendor_id, sales_month, coalesce(sold, 0) AS turnover,
        CASE
            WHEN abs(sold) > 9999999999.99 THEN 'overflow'
            WHEN vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM sellers)
                THEN 'bad_vendor'
        END AS reason
    FROM requests LEFT JOIN sales USING (vendor_id, sales_month)
    WHERE kind = 'calculate_commission'
)
SELECT seq, vendor_id, sales_month, reason IS NULL AS accepted, reason,
    if(accepted, row_number() OVER (PARTITION BY reason ORDER BY seq), NULL) AS commission_id,
    if(accepted, turnover, NULL)::DECIMAL(12, 2) AS total_sales,
    round(total_sales * 0.1, 2)::DECIMAL(12, 2) AS commission_amount
FROM judged
"""

COMMISSION_REPORT = f"""
SELECT company_name, sales_month, total_sales, commission_amount
FROM ({COMMISSION_DECISIONS}) JOIN sellers USING (vendor_id)
WHERE accepted
ORDER BY sales_month DESC NULLS LAST, seq
"""

COMMISSIONS_AFTER_ALL_REQUESTS = f"""
WITH {_build_order_ctes()}, {_SALES},
asked AS (
    SELECT DISTINCT seq, vendor_id, sales_month FROM requests WHERE kind = 'calculate_commission'
),
summed AS (
    SELECT seq, vendor_id, sales_month, coalesce(sold, 0) + (
        SELECT coalesce(sum(quantity::BIGINT * item_price), 0)
        FROM placed JOIN products USING (product_id)
        WHERE accepted AND placed.seq < asked.seq AND products.vendor_id = asked.vendor_id
            AND strftime(called_at, '%Y-%m') = asked.sales_month
    ) AS turnover
    FROM asked LEFT JOIN sales USING (vendor_id, sales_month)
)
SELECT seq, company_name, sales_month, turnover::DECIMAL(12, 2) AS total_sales,
    round(total_sales * 0.1, 2)::DECIMAL(12, 2) AS commission_amount
FROM summed JOIN sellers USING (vendor_id)
WHERE abs(turnover) <= 9999999999.99
"""

VENDOR_MONTH_TOTALS = f"""
WITH {_SALES}
SELECT vendor_id, sales_month, lines AS line_count, sold AS total_sales,
    round(sold * 0.1, 2) AS commission_amount
FROM sales SEMI JOIN sellers USING (vendor_id)
"""

MONTH_SETTLEMENT = f"""
WITH {_SALES}
SELECT vendor_id, '2025-06' AS sales_month, coalesce(lines, 0) AS line_count,
    coalesce(sold, 0) AS total_sales, round(total_sales * 0.1, 2) AS commission_amount
FROM sellers LEFT JOIN (FROM sales WHERE sales_month = '2025-06') USING (vendor_id)
"""

PRODUCT_UPDATE_LOG = """
SELECT row_number() OVER (ORDER BY seq) AS log_id, seq, user_id, 'Update Product' AS action,
    'Products' AS table_affected, called_at AS logged_at
FROM (SELECT DISTINCT seq, called_at, product_id FROM requests WHERE kind = 'update_product')
JOIN products USING (product_id) JOIN sellers USING (vendor_id)
WHERE user_id IS NOT NULL
"""

AUDIT_TRAIL = f"""
WITH {_build_order_ctes()}, {_REVIEWS},
touches AS (
    SELECT seq, called_at, product_id FROM placed WHERE accepted
    UNION
    SELECT seq, called_at, product_id FROM reviews
    UNION
    SELECT r.seq, r.called_at, product_id
    FROM requests r JOIN placed USING (customer_id, product_id)
    WHERE kind = 'add_review' AND coalesce(rating, 1) BETWEEN 1 AND 5
        AND accepted AND placed.seq < r.seq
),
entries AS (
    SELECT 1 AS step, seq, user_id, 'Update Product' AS action, 'Products' AS table_affected,
        called_at AS logged_at
    FROM touches JOIN products USING (product_id) JOIN sellers USING (vendor_id)
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 2, seq, customer_id, 'PlaceOrder', 'Orders', called_at FROM placed WHERE accepted
)
SELECT row_number() OVER (ORDER BY seq, step) AS log_id, * EXCLUDE (step) FROM entries
"""

UNITS_SOLD = """
SELECT product_id, product_name, sum(quantity)::BIGINT AS total_sold
FROM products JOIN order_items USING (product_id)
GROUP BY ALL
"""

SALES_RANKING = f"{UNITS_SOLD} ORDER BY total_sold DESC NULLS LAST, product_id"

TOP_PRODUCTS = f"{SALES_RANKING} LIMIT 5"

CUSTOMER_SPENDING = f"""
WITH {_COMPLETED_PAYMENTS}
SELECT user_id, user_name, count(*) AS total_orders, sum(amount) AS total_spend
FROM completed JOIN shop_orders USING (order_id) JOIN shop_users ON user_id = customer_id
GROUP BY ALL
"""

TOP_CUSTOMERS = (
    f"{CUSTOMER_SPENDING} ORDER BY total_spend DESC NULLS LAST, user_id LIMIT 5"
)

ORDER_PAYMENT_RECONCILIATION = f"""
WITH {_COMPLETED_PAYMENTS},
sums AS (
    SELECT order_id,
        (
            SELECT coalesce(sum(quantity::BIGINT * item_price), 0)
            FROM order_items WHERE order_id = o.order_id
        ) AS order_total,
        (SELECT coalesce(sum(amount), 0) FROM completed WHERE order_id = o.order_id) AS paid_total
    FROM shop_orders o
)
SELECT *, order_total - paid_total AS balance,
    ['overpaid', 'settled', 'underpaid'][2 + sign(balance)] AS verdict
FROM sums
"""

VENDOR_SCORECARD = f"""
WITH {_REVIEWS},
facts AS (
    SELECT product_id, true AS listed FROM products
    UNION ALL BY NAME
    SELECT product_id, quantity, item_price FROM order_items
    UNION ALL BY NAME
    SELECT product_id, seq, rating FROM reviews
)
SELECT vendor_id, company_name,
    count(listed) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity::BIGINT * item_price), 0) AS total_sales,
    count(seq) AS review_count,
    {_build_mean_rating_sql(2)} AS average_rating
FROM sellers LEFT JOIN products USING (vendor_id) LEFT JOIN facts USING (product_id)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_CATEGORY_MONTH = """
WITH sold AS (
    SELECT strftime(order_date, '%Y-%m') AS sales_month, category, product_id,
        sum(quantity)::BIGINT AS total_sold
    FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
    WHERE quantity IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT sales_month, category,
    row_number() OVER (PARTITION BY sales_month, category ORDER BY total_sold DESC, product_id)::INT
        AS sales_rank,
    product_id, total_sold
FROM sold
QUALIFY sales_rank <= 5
"""

STOCK_COVER = """
SELECT product_id, vendor_id, stock_qty::BIGINT AS stock_qty, sum(quantity)::BIGINT AS units_sold,
    units_sold - products.stock_qty AS units_to_order
FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
WHERE strftime(order_date, '%Y-%m') = '2025-06' AND quantity > 0
GROUP BY product_id, vendor_id, products.stock_qty
HAVING units_to_order > 0
"""

DELIVERED_ORDERS = "FROM shop_orders WHERE lower(order_status) = 'delivered'"

ORDERS_IN_MONTH = "FROM shop_orders WHERE strftime(order_date, '%Y-%m') = '2025-06'"

ORDERS_PER_MONTH = """
SELECT strftime(order_date, '%Y-%m') AS sales_month, count(*) AS order_count
FROM shop_orders
GROUP BY ALL
"""

ORDER_QUOTES = """
SELECT DISTINCT seq, product_id, quantity, products.price, stock_qty::BIGINT AS stock_qty
FROM requests LEFT JOIN products USING (product_id)
WHERE kind = 'place_order'
"""

OPENING_STOCK_VERDICTS = f"""
SELECT seq, product_id, if(stock_qty < quantity, 'short', 'passes') AS verdict FROM ({ORDER_QUOTES})
"""

VENDOR_SALES_LINES = """
SELECT order_item_id, order_date, company_name, product_name, quantity, item_price
FROM order_items JOIN shop_orders USING (order_id)
JOIN products USING (product_id) JOIN sellers USING (vendor_id)
WHERE order_date IS NOT NULL
"""

LINE_COMMISSIONS = """
SELECT order_item_id, (quantity::BIGINT * item_price)::DECIMAL(38, 2) AS line_value,
    line_value * 0.10 AS commission, line_value * 0.90 AS vendor_share
FROM order_items
"""

ORDER_COMMISSIONS = """
SELECT order_id, coalesce(sum(quantity::BIGINT * item_price), 0) AS order_total,
    round(order_total * 0.1, 2) AS commission_amount
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id
"""

GROSS_SALES = (
    "SELECT sum(quantity::BIGINT * item_price) AS total_sales FROM order_items"
)

PURCHASE_COUNT = """
SELECT count(*) AS purchases
FROM order_items JOIN shop_orders USING (order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""

REPRICED_PRODUCTS = """
WITH latest AS (
    SELECT DISTINCT ON (product_id) product_id, seq, price
    FROM requests
    WHERE kind = 'update_product'
    ORDER BY seq DESC
)
SELECT
    products.* REPLACE (
        if(seq IS NULL, products.price, latest.price) AS price, stock_qty::BIGINT AS stock_qty
    ),
    seq IS NOT NULL AS repriced
FROM products LEFT JOIN latest USING (product_id)
"""

STOCK_SNAPSHOT = """
SELECT product_id, stock_qty::BIGINT AS stock_qty,
    (SELECT max(called_at) FROM requests) AS counted_at
FROM products
"""

OUTCOMES_OF_ALL_REQUESTS = f"""
WITH {_build_order_ctes()}, {_PURCHASES}, {_SALES},
asked AS (SELECT DISTINCT * EXCLUDE (notes, comment_text, payload) FROM requests),
judged AS (
    SELECT seq, kind, {_BAD_PAYMENT_ENUM} IS NOT TRUE AND if(
        order_seq IS NULL,
        order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders),
        order_seq < seq AND order_seq IN (SELECT seq FROM placed WHERE accepted)
    ) AS accepted, NULL::DECIMAL(38, 2) AS turnover
    FROM asked
    WHERE kind = 'add_payment'
    UNION ALL
    SELECT seq, kind, coalesce(rating, 1) BETWEEN 1 AND 5 AND (
        purchases.product_id IS NOT NULL OR EXISTS (
            FROM placed p
            WHERE p.accepted AND p.seq < asked.seq
                AND p.customer_id = asked.customer_id AND p.product_id = asked.product_id
        )
    ), NULL
    FROM asked LEFT JOIN purchases USING (customer_id, product_id)
    WHERE kind = 'add_review'
    UNION ALL
    SELECT seq, kind,
        abs(turnover) <= 9999999999.99
            AND (vendor_id IS NULL OR vendor_id IN (SELECT vendor_id FROM sellers)),
        turnover
    FROM (
        SELECT seq, kind, vendor_id, coalesce(sold, 0) + (
            SELECT coalesce(sum(p.quantity::BIGINT * item_price), 0)
            FROM placed p JOIN products USING (product_id)
            WHERE p.accepted AND p.seq < asked.seq AND products.vendor_id = asked.vendor_id
                AND strftime(p.called_at, '%Y-%m') = asked.sales_month
        ) AS turnover
        FROM asked LEFT JOIN sales USING (vendor_id, sales_month)
        WHERE kind = 'calculate_commission'
    )
)
SELECT seq, kind, accepted,
    if(accepted, row_number() OVER (PARTITION BY kind, accepted ORDER BY seq), NULL) AS new_id,
    if(accepted, turnover, NULL)::DECIMAL(12, 2) AS total_sales
FROM judged
UNION ALL
SELECT seq, 'place_order', accepted, order_id, NULL FROM placed
"""

PRODUCT_VERSIONS = f"""
WITH lines AS (
    SELECT order_items.* FROM order_items JOIN ({LINE_DECISIONS}) d USING (order_item_id)
    WHERE accepted AND d.product_id IN (SELECT product_id FROM products)
),
bought AS (SELECT customer_id, product_id FROM lines JOIN shop_orders USING (order_id)),
events AS (
    SELECT product_id, 'line' AS cause, order_item_id AS source_id, -quantity::BIGINT AS units,
        NULL AS new_price, NULL AS rating
    FROM lines
    UNION
    SELECT product_id, 'update', seq, quantity, price, NULL FROM requests
    WHERE kind = 'update_product'
    UNION
    SELECT product_id, 'review', seq, 0, NULL, rating
    FROM requests SEMI JOIN bought USING (customer_id, product_id)
    WHERE kind = 'add_review' AND coalesce(rating, 1) BETWEEN 1 AND 5
)
SELECT product_id, row_number() OVER so_far AS version, cause, source_id,
    if(
        bool_or(cause = 'update') OVER so_far,
        arg_max_null(new_price, source_id) FILTER (cause = 'update') OVER so_far,
        products.price
    ) AS price,
    if(bool_or(units IS NULL) OVER so_far, NULL, products.stock_qty + sum(units) OVER so_far)
        ::BIGINT AS stock_qty,
    if(bool_or(cause = 'review') OVER so_far, {_build_mean_rating_sql(1, "OVER so_far")}, products.avg_rating)
        AS avg_rating,
    user_id,
    if(user_id IS NULL, NULL, count(user_id) OVER (ORDER BY cause <> 'line', source_id)) AS log_id
FROM events JOIN products USING (product_id) LEFT JOIN sellers USING (vendor_id)
WINDOW so_far AS (PARTITION BY product_id ORDER BY cause <> 'line', source_id)
"""

COMMISSION_RECONCILIATION = f"""
WITH {_SALES},
lines AS (
    SELECT vendor_id, strftime(order_date, '%Y-%m') AS sales_month, order_date,
        quantity::BIGINT * item_price AS value
    FROM order_items JOIN products USING (product_id) JOIN shop_orders USING (order_id)
),
charges AS (
    SELECT seq, vendor_id, sales_month,
        coalesce(sum(value) FILTER (order_date <= called_at), 0) AS so_far,
        round(so_far * 0.1, 2) AS charge
    FROM (
        SELECT DISTINCT seq, vendor_id, sales_month, called_at FROM requests
        WHERE kind = 'calculate_commission'
    ) JOIN lines USING (vendor_id, sales_month)
    GROUP BY seq, vendor_id, sales_month
    HAVING abs(so_far) <= 9999999999.99
)
SELECT vendor_id, sales_month, round(sold * 0.1, 2) AS commission_due, count(seq) AS calculations,
    coalesce(sum(charge), 0) AS commission_charged,
    arg_max(charge, seq)::DECIMAL(12, 2) AS latest_charge,
    commission_charged - commission_due AS overcharged
FROM sales SEMI JOIN sellers USING (vendor_id) LEFT JOIN charges USING (vendor_id, sales_month)
GROUP BY vendor_id, sales_month, sold
"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (
        SELECT DISTINCT order_id, product_id FROM order_items
        SEMI JOIN products USING (product_id) SEMI JOIN shop_orders USING (order_id)
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
"""
