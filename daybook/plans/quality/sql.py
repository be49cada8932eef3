"""DuckDB reference queries that tests compare with the Spark data quality jobs."""

from daybook.plans.loading.sql import (
    RAW_ROWS,
    normalize_text,
    strict_cast,
    unknown,
    matches_type_format,
)

_BAD_METHOD = (
    "kind = 'add_payment' AND lower(pay_method) NOT IN ('card', 'upi', 'cod', 'wallet')"
)
_BAD_STATUS = """(
    kind = 'add_payment' AND lower(payment_status) NOT IN ('pending', 'completed', 'failed')
    OR kind = 'add_bill' AND lower(payment_status) NOT IN ('paid', 'unpaid', 'pending')
)"""

_KEYS = {
    "patients": "patient_id",
    "doctors": "doctor_id",
    "slots": "slot_id",
    "appointments": "appointment_id",
    "treatments": "treatment_id",
    "treatment_types": "treatment_type_id",
    "shop_users": "user_id",
    "sellers": "vendor_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "requests": "seq",
}


def _build_violations_sql(rule: str, *checks: tuple[str, str, str]) -> str:
    """Build a query that unions the violations from each (table, column, clause) check."""
    return "\nUNION\n".join(
        f"SELECT DISTINCT '{table}' AS table_name, {_KEYS[table]} AS row_id, '{rule}' AS rule, "
        f"'{column}' AS column_name FROM {table} {clause}"
        for table, column, clause in checks
    )


def _build_foreign_key_check(
    table: str, column: str, parent: str, kind: str = ""
) -> tuple[str, str, str]:
    kind_filter = f" AND kind = '{kind}'" if kind else ""
    return (
        table,
        column,
        f"WHERE {unknown(column, parent, _KEYS.get(parent))}{kind_filter}",
    )


def _build_unique_check(table: str, column: str, key_expr: str) -> tuple[str, str, str]:
    row_number = f"row_number() OVER (PARTITION BY {key_expr} ORDER BY {_KEYS[table]})"
    return table, column, f"WHERE {column} IS NOT NULL QUALIFY {row_number} > 1"


def _build_enum_check(
    table: str, column: str, *allowed_values: str
) -> tuple[str, str, str]:
    return table, column, f"WHERE lower({column}) NOT IN {allowed_values}"


def _build_cast_error_sql(sql_type: str, is_number: bool = True) -> str:
    is_overflow = matches_type_format("text", sql_type) if is_number else "false"
    reason = f"if({is_overflow}, 'overflow', 'unreadable')"
    return f"if({strict_cast('text', sql_type)} IS NULL, {reason}, NULL)"


MISSING_VALUES = f"""
WITH raw AS ({RAW_ROWS}),
required (target_table, fields) AS (
    VALUES
        ('patients', ['patient_name', 'dob']),
        ('doctors', ['doctor_name']),
        ('treatment_types', ['treatment_name', 'standard_cost']),
        ('slots', ['doctor_id', 'slot_time']),
        ('appointments', ['patient_id', 'doctor_id', 'appointment_date']),
        ('shop_users', ['user_role'])
)
SELECT DISTINCT target_table AS table_name, seq AS row_id,
    if(doc IS NULL, 'malformed', 'not_null') AS rule,
    if(doc IS NULL, 'payload', field) AS column_name
FROM (SELECT *, unnest(fields) AS field FROM raw JOIN required USING (target_table))
WHERE (doc ->> field) IS NULL
"""

KEY_VIOLATIONS = f"""
WITH claims AS (
    SELECT target_table AS table_name, seq AS row_id,
        if(target_table = 'appointments', 'appointment_id', 'order_id') AS column_name,
        {strict_cast("(doc ->> column_name)", "BIGINT")} AS id
    FROM ({RAW_ROWS})
    WHERE target_table IN ('appointments', 'shop_orders')
)
SELECT table_name, row_id,
    CASE
        WHEN id IS NULL THEN 'null_key'
        WHEN table_name = 'appointments' AND id IN (SELECT appointment_id FROM appointments)
            OR table_name = 'shop_orders' AND id IN (SELECT order_id FROM shop_orders)
            THEN 'stored_key'
        WHEN row_id > min(row_id) OVER (PARTITION BY table_name, id) THEN 'repeated_key'
    END AS rule,
    column_name
FROM claims
QUALIFY rule IS NOT NULL
"""

TYPE_VIOLATIONS = f"""
WITH cells AS (
    SELECT target_table, seq, field, doc ->> field AS text
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM ({RAW_ROWS}))
)
SELECT target_table AS table_name, seq AS row_id,
    CASE
        WHEN field = 'category' AND length(text) > 50
            OR field = 'company_name' AND length(text) > 150
            OR field = 'contact_info' AND length(text) > 255
            OR length(text) > 100 AND field IN (
                'patient_name', 'doctor_name', 'specialty', 'treatment_name', 'user_name', 'email',
                'product_name'
            ) THEN 'too_long'
        WHEN field = 'dob' THEN {_build_cast_error_sql("DATE", is_number=False)}
        WHEN field IN ('slot_time', 'appointment_date', 'order_date')
            THEN {_build_cast_error_sql("TIMESTAMP", is_number=False)}
        WHEN field = 'is_booked' THEN {_build_cast_error_sql("BOOLEAN", is_number=False)}
        WHEN field = 'stock_qty' THEN {_build_cast_error_sql("INT")}
        WHEN field IN (
            'appointment_id', 'patient_id', 'doctor_id', 'slot_id', 'user_id', 'vendor_id',
            'order_id', 'customer_id'
        ) THEN {_build_cast_error_sql("BIGINT")}
        WHEN field IN ('price', 'standard_cost') THEN {_build_cast_error_sql("DECIMAL(10, 2)")}
        WHEN field IN ('vendor_rating', 'avg_rating') THEN {_build_cast_error_sql("DECIMAL(2, 1)")}
    END AS rule,
    field AS column_name
FROM cells
WHERE text IS NOT NULL AND rule IS NOT NULL
"""

UNIQUE_VIOLATIONS = _build_violations_sql(
    "unique",
    _build_unique_check(
        "treatment_types", "treatment_name", normalize_text("treatment_name")
    ),
    _build_unique_check("shop_users", "email", normalize_text("email")),
    _build_unique_check("sellers", "user_id", "user_id"),
)

ORPHANS = _build_violations_sql(
    "foreign_key",
    _build_foreign_key_check("slots", "doctor_id", "doctors"),
    _build_foreign_key_check("appointments", "patient_id", "patients"),
    _build_foreign_key_check("appointments", "doctor_id", "doctors"),
    _build_foreign_key_check("appointments", "slot_id", "slots"),
    _build_foreign_key_check("treatments", "appointment_id", "appointments"),
    _build_foreign_key_check("treatments", "treatment_type_id", "treatment_types"),
    _build_foreign_key_check("sellers", "user_id", "shop_users"),
    _build_foreign_key_check("products", "vendor_id", "sellers"),
    _build_foreign_key_check("shop_orders", "customer_id", "shop_users"),
    _build_foreign_key_check("order_items", "order_id", "shop_orders"),
    _build_foreign_key_check("order_items", "product_id", "products"),
    _build_foreign_key_check("requests", "patient_id", "patients", "add_bill"),
    _build_foreign_key_check("requests", "order_id", "shop_orders", "add_payment"),
    _build_foreign_key_check("requests", "customer_id", "shop_users", "add_review"),
    _build_foreign_key_check("requests", "product_id", "products", "add_review"),
    _build_foreign_key_check(
        "requests", "vendor_id", "sellers", "calculate_commission"
    ),
)

ENUM_VIOLATIONS = _build_violations_sql(
    "enum",
    _build_enum_check("patients", "gender", "male", "female", "other"),
    _build_enum_check(
        "appointments", "appointment_status", "scheduled", "completed", "cancelled"
    ),
    _build_enum_check("shop_users", "user_role", "admin", "vendor", "customer"),
    _build_enum_check(
        "shop_orders", "order_status", "placed", "shipped", "delivered", "cancelled"
    ),
    ("requests", "pay_method", f"WHERE {_BAD_METHOD}"),
    ("requests", "payment_status", f"WHERE {_BAD_STATUS}"),
)

RATINGS_OUT_OF_RANGE = _build_violations_sql(
    "range",
    ("requests", "rating", "WHERE kind = 'add_review' AND (rating < 1 OR rating > 5)"),
)

ROUTED_REQUESTS = f"""
WITH judged AS (
    SELECT DISTINCT seq, kind,
        CASE
            WHEN kind IN ('book', 'book_treat', 'make_bill', 'add_bill') AND patient_id IS NULL
                OR kind IN ('book', 'book_treat') AND (doctor_id IS NULL OR slot_time IS NULL)
                OR kind = 'book_treat' AND (treatment_type_id IS NULL OR treatment_cost IS NULL)
                OR kind = 'add_bill' AND amount IS NULL THEN 'missing_value'
            WHEN {_BAD_METHOD} OR {_BAD_STATUS} THEN 'bad_enum'
            WHEN kind = 'add_review' AND rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN {unknown("patient_id", "patients")}
                OR {unknown("treatment_type_id", "treatment_types")}
                OR {unknown("customer_id", "shop_users", "user_id")}
                OR {unknown("vendor_id", "sellers")}
                OR {unknown("product_id", "products")}
                OR {unknown("order_id", "shop_orders")} THEN 'bad_reference'
        END AS reason
    FROM requests
)
SELECT seq, kind, reason IS NULL AS accepted, reason FROM judged
"""

CONTROL_TOTALS = """
WITH once AS (SELECT DISTINCT seq, kind, amount FROM requests)
SELECT 'treatment_cost' AS measure, count(*) AS row_count, count(treatment_cost) AS value_count,
    sum(treatment_cost) AS total
FROM treatments
UNION ALL
SELECT 'line_value', count(*), count(worth), sum(worth)
FROM (SELECT quantity::BIGINT * item_price AS worth FROM order_items)
UNION ALL
SELECT 'billed', count(*), count(amount), sum(amount) FROM once WHERE kind = 'add_bill'
UNION ALL
SELECT 'paid', count(*), count(amount), sum(amount) FROM once WHERE kind = 'add_payment'
"""


def _judged(
    table: str,
    request_filter: str | None = None,
    own: dict[str, str] | None = None,
    parents: dict[str, str] | None = None,
    unique: str = "NULL",
) -> str:
    """Build a CTE that validates a table and returns each row's ``row_id`` and ``reason``.

    ``own`` maps failure reasons to row-level predicates. ``parents`` maps foreign key columns
    to the tables they reference.
    """
    rules = list((own or {}).items())
    for column, parent in (parents or {}).items():
        is_orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT row_id FROM {parent}_judged)"
        rules.append(("bad_reference", is_orphan))
    for column, parent in (parents or {}).items():
        quarantined_ids = f"SELECT row_id FROM {parent}_judged WHERE reason IS NOT NULL"
        rules.append(("withheld_parent", f"{column} IN ({quarantined_ids})"))
    cases = " ".join(f"WHEN {condition} THEN '{reason}'" for reason, condition in rules)
    source = (
        f"(SELECT DISTINCT * FROM requests WHERE {request_filter})"
        if request_filter
        else table
    )
    return f"""
{table}_judged AS (
    SELECT '{table}' AS table_name, row_id, coalesce(fault, CASE
        WHEN value IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY fault, value)
        THEN 'duplicate'
    END) AS reason
    FROM (
        SELECT {_KEYS.get(table, "seq")} AS row_id, CASE {cases} END AS fault, {unique} AS value
        FROM {source}
    )
)"""


def _build_publication_sql(*ctes: str) -> str:
    union_sql = " UNION ALL ".join(f"FROM {cte.split()[0]}" for cte in ctes)
    return f"WITH {', '.join(ctes)}\n{union_sql}"


CLINIC_PUBLICATION = _build_publication_sql(
    _judged(
        "patients",
        own={
            "too_long": "length(patient_name) > 100 OR length(contact_info) > 255",
            "bad_enum": "lower(gender) NOT IN ('male', 'female', 'other')",
        },
    ),
    _judged(
        "doctors",
        own={"too_long": "length(doctor_name) > 100 OR length(specialty) > 100"},
    ),
    _judged(
        "treatment_types",
        own={"too_long": "length(treatment_name) > 100"},
        unique=normalize_text("treatment_name"),
    ),
    _judged("slots", parents={"doctor_id": "doctors"}),
    _judged(
        "appointments",
        own={
            "bad_enum": "lower(appointment_status) NOT IN ('scheduled','completed','cancelled')"
        },
        parents={"patient_id": "patients", "doctor_id": "doctors", "slot_id": "slots"},
    ),
    _judged(
        "treatments",
        parents={
            "appointment_id": "appointments",
            "treatment_type_id": "treatment_types",
        },
    ),
    _judged(
        "billing",
        "kind = 'add_bill'",
        {
            "missing_value": "patient_id IS NULL OR amount IS NULL",
            "bad_enum": _BAD_STATUS,
        },
        {"patient_id": "patients"},
    ),
)

MARKETPLACE_PUBLICATION = _build_publication_sql(
    _judged(
        "shop_users",
        own={
            "too_long": "length(user_name) > 100 OR length(email) > 100",
            "bad_enum": "lower(user_role) NOT IN ('admin', 'vendor', 'customer')",
        },
        unique=normalize_text("email"),
    ),
    _judged(
        "sellers",
        own={"too_long": "length(company_name) > 150"},
        parents={"user_id": "shop_users"},
        unique="user_id",
    ),
    _judged(
        "products",
        own={"too_long": "length(product_name) > 100 OR length(category) > 50"},
        parents={"vendor_id": "sellers"},
    ),
    _judged(
        "shop_orders",
        own={
            "bad_enum": "lower(order_status) NOT IN ('placed','shipped','delivered','cancelled')"
        },
        parents={"customer_id": "shop_users"},
    ),
    _judged(
        "order_items", parents={"order_id": "shop_orders", "product_id": "products"}
    ),
    _judged(
        "payments",
        "kind = 'add_payment' AND order_seq IS NULL",
        {"bad_enum": f"{_BAD_METHOD} OR {_BAD_STATUS}"},
        {"order_id": "shop_orders"},
    ),
    _judged(
        "reviews",
        "kind = 'add_review'",
        {"bad_rating": "rating NOT BETWEEN 1 AND 5"},
        {"customer_id": "shop_users", "product_id": "products"},
    ),
    _judged(
        "commissions",
        "kind = 'calculate_commission'",
        {"too_long": "length(sales_month) > 7"},
        {"vendor_id": "sellers"},
    ),
    _judged("audit_log", "kind = 'place_order'", parents={"customer_id": "shop_users"}),
)
