"""DuckDB reference queries that tests use to verify the Spark load jobs."""

# Deduplicated load requests. ``doc`` is the payload if it is a valid JSON object, otherwise null.
RAW_ROWS = """
SELECT DISTINCT seq, called_at, target_table,
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
FROM requests
WHERE kind = 'load_row'
"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "INT": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DECIMAL": "-?[0-9]+([.][0-9]+)?",
    "BOOLEAN": "(?i)true|false|1|0",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def matches_type_format(text: str, sql_type: str) -> str:
    """Build a SQL predicate that checks whether the text matches the type's format."""
    return f"regexp_full_match({text}, '{_PATTERNS[sql_type.partition('(')[0]]}')"


def strict_cast(text: str, sql_type: str) -> str:
    """Build SQL that casts the text to the type, yielding null for invalid input."""
    year_zero_guard = (
        f" AND {text} NOT LIKE '0000%'" if sql_type in ("DATE", "TIMESTAMP") else ""
    )
    return f"if({matches_type_format(text, sql_type)}{year_zero_guard}, try_cast({text} AS {sql_type}), NULL)"


def _build_typed_rows_sql(
    table: str, required: str = "", **fields: str | int | list[str]
) -> str:
    """Build SQL that casts a table's raw rows and reports row-level validation errors in ``fault``.

    Each field is specified by its SQL type, maximum length or allowed values.
    """
    columns = []
    error_conditions = {"bad_type": ["false"], "bad_enum": ["false"]}
    for name, rule in fields.items():
        text = f"(doc ->> '{name}')"
        if isinstance(rule, int):
            value = f"if(length({text}) <= {rule}, {text}, NULL)"
        elif isinstance(rule, list):
            value = f"{rule}[list_position({[choice.lower() for choice in rule]}, lower({text}))]"
        else:
            value = strict_cast(text, rule)
        columns.append(f"{value} AS {name}")
        reason = "bad_enum" if isinstance(rule, list) else "bad_type"
        error_conditions[reason].append(f"{text} IS NOT NULL AND {name} IS NULL")
    missing_conditions = [
        "false",
        *(f"(doc ->> '{name}') IS NULL" for name in required.split()),
    ]
    return f"""
    SELECT seq, called_at, target_table, doc, {", ".join(columns)},
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN {" OR ".join(missing_conditions)} THEN 'missing_value'
            WHEN {" OR ".join(error_conditions["bad_type"])} THEN 'bad_type'
            WHEN {" OR ".join(error_conditions["bad_enum"])} THEN 'bad_enum'
        END AS fault
    FROM ({RAW_ROWS})
    WHERE target_table = '{table}'
    """


def normalize_text(text: str) -> str:
    """Build SQL that case-folds the text and strips accents and common stroke diacritics."""
    return f"replace(translate(lower(strip_accents({text})), 'ςđħłøŧ', 'σdhlot'), 'ß', 'ss')"


def unknown(column: str, parent: str, key: str | None = None) -> str:
    """Build a SQL predicate for a non-null foreign key that is missing from the parent table."""
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {key or column} FROM {parent}))"


def _build_decisions_sql(
    table: str,
    key: str,
    required: str = "",
    dangling: str = "false",
    unique: str = "NULL",
    **fields: str | int | list[str],
) -> str:
    """Build SQL that returns each raw row's rejection reason or stored values.

    ``key`` is generated unless it is one of ``fields``.
    """
    max_id_sql = f"(SELECT coalesce(max({key}), 0) FROM {table})"
    column_exprs = {
        key: f"{max_id_sql} + row_number() OVER (PARTITION BY reason ORDER BY seq)"
    }
    column_exprs |= {name: name for name in fields}
    select_list = ", ".join(
        f"if(reason IS NULL, {sql}, NULL) AS {name}"
        for name, sql in column_exprs.items()
    )
    return f"""
WITH checked AS (
    SELECT *, coalesce(fault, if({dangling}, 'bad_reference', NULL)) AS flaw, {unique} AS claim
    FROM ({_build_typed_rows_sql(table, required, **fields)})
),
judged AS (
    SELECT *,
        CASE
            WHEN flaw IS NOT NULL OR claim IS NULL THEN flaw
            WHEN claim IN (SELECT {unique} FROM {table})
                OR seq > min(seq) OVER (PARTITION BY flaw, claim) THEN 'duplicate'
        END AS reason
    FROM checked
)
SELECT seq, reason, {select_list} FROM judged
"""


PATIENT_LOAD = _build_decisions_sql(
    "patients",
    "patient_id",
    required="patient_name dob",
    patient_name=100,
    dob="DATE",
    gender=["Male", "Female", "Other"],
    contact_info=255,
)

_DOCTOR_LOAD = _build_decisions_sql(
    "doctors", "doctor_id", "doctor_name", doctor_name=100, specialty=100
)

_TREATMENT_TYPE_LOAD = _build_decisions_sql(
    "treatment_types",
    "treatment_type_id",
    required="treatment_name standard_cost",
    unique=normalize_text("treatment_name"),
    treatment_name=100,
    standard_cost="DECIMAL(10, 2)",
)

CATALOGUE_LOAD = f"""
SELECT seq, 'doctors' AS target_table, reason, doctor_id AS new_id, doctor_name AS entry_name,
    specialty, NULL::DECIMAL(10, 2) AS standard_cost
FROM ({_DOCTOR_LOAD})
UNION ALL
SELECT seq, 'treatment_types', reason, treatment_type_id, treatment_name, NULL, standard_cost
FROM ({_TREATMENT_TYPE_LOAD})
"""

_SLOT_LOAD_AS_GIVEN = _build_decisions_sql(
    "slots",
    "slot_id",
    required="doctor_id slot_time",
    dangling=unknown("doctor_id", "doctors"),
    doctor_id="BIGINT",
    slot_time="TIMESTAMP",
    is_booked="BOOLEAN",
)

SLOT_LOAD = f"""
SELECT seq, reason, slot_id, doctor_id, slot_time,
    if(reason IS NULL AND NOT json_exists(doc, 'is_booked'), false, is_booked) AS is_booked
FROM ({_SLOT_LOAD_AS_GIVEN}) JOIN ({RAW_ROWS}) USING (seq)
"""

APPOINTMENT_LOAD = _build_decisions_sql(
    "appointments",
    "appointment_id",
    required="appointment_id patient_id doctor_id appointment_date",
    dangling=" OR ".join(
        unknown(f"{entity}_id", f"{entity}s")
        for entity in ("patient", "doctor", "slot")
    ),
    unique="appointment_id",
    appointment_id="BIGINT",
    patient_id="BIGINT",
    doctor_id="BIGINT",
    appointment_date="TIMESTAMP",
    appointment_status=["Scheduled", "Completed", "Cancelled"],
    slot_id="BIGINT",
)

USER_LOAD = _build_decisions_sql(
    "shop_users",
    "user_id",
    required="user_role",
    unique=normalize_text("email"),
    user_name=100,
    email=100,
    user_role=["Admin", "Vendor", "Customer"],
)

SELLER_LOAD = _build_decisions_sql(
    "sellers",
    "vendor_id",
    dangling=unknown("user_id", "shop_users"),
    unique="user_id",
    user_id="BIGINT",
    company_name=150,
    vendor_rating="DECIMAL(2, 1)",
)

PRODUCT_LOAD = _build_decisions_sql(
    "products",
    "product_id",
    dangling=unknown("vendor_id", "sellers"),
    vendor_id="BIGINT",
    product_name=100,
    price="DECIMAL(10, 2)",
    stock_qty="INT",
    category=50,
    avg_rating="DECIMAL(2, 1)",
)

_TYPED_ORDERS = _build_typed_rows_sql(
    "shop_orders",
    required="order_id",
    order_id="BIGINT",
    customer_id="BIGINT",
    order_date="TIMESTAMP",
    order_status=["Placed", "Shipped", "Delivered", "Cancelled"],
)

_ORDER_UPSERTS = f"""
upserts AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS turn
    FROM ({_TYPED_ORDERS})
    WHERE fault IS NULL AND NOT {unknown("customer_id", "shop_users", "user_id")}
)"""

RAW_ORDERS_WITH_DEFAULTS = f"""
WITH {_ORDER_UPSERTS}
SELECT seq, order_id, customer_id,
    if(json_exists(doc, 'order_date'), order_date, called_at) AS order_date,
    if(json_exists(doc, 'order_status'), order_status, 'Placed') AS order_status
FROM upserts
"""

MERGED_ORDERS = f"""
WITH RECURSIVE {_ORDER_UPSERTS},
versions AS (
    FROM (
        SELECT *, 0::BIGINT AS applied_rows FROM shop_orders
        UNION ALL
        SELECT order_id, NULL, called_at, 'Placed', 0
        FROM upserts ANTI JOIN shop_orders USING (order_id)
        WHERE turn = 1
    )
    UNION ALL
    SELECT u.order_id,
        if(json_exists(doc, 'customer_id'), u.customer_id, v.customer_id),
        if(json_exists(doc, 'order_date'), u.order_date, v.order_date),
        if(json_exists(doc, 'order_status'), u.order_status, v.order_status),
        turn
    FROM versions v JOIN upserts u ON u.order_id = v.order_id AND turn = applied_rows + 1
)
FROM versions
QUALIFY applied_rows = max(applied_rows) OVER (PARTITION BY order_id)
"""

_TYPED_PATIENTS = _build_typed_rows_sql(
    "patients",
    patient_name=100,
    dob="DATE",
    gender=["Male", "Female", "Other"],
    contact_info=255,
)

TYPED_RAW_PATIENTS = f"""
SELECT seq, patient_name, dob, gender, contact_info FROM ({_TYPED_PATIENTS}) WHERE doc IS NOT NULL
"""

DOCTORS_AFTER_LOAD = f"""
FROM doctors
UNION ALL
SELECT doctor_id, doctor_name, specialty FROM ({_DOCTOR_LOAD}) WHERE reason IS NULL
"""

ALL_TREATMENTS = "FROM treatments"

APPOINTMENTS_WITH_BILL_COLUMN = "SELECT *, NULL::BIGINT AS bill_id FROM appointments"

ORDERS_WITH_MONTH = """
SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'none') AS part_month FROM shop_orders
"""

EXPORT_SUMMARY = """
WITH exported (domain_name, table_name, id, dated) AS (
    SELECT 'clinic', 'patients', patient_id, NULL::TIMESTAMP FROM patients
    UNION ALL SELECT 'clinic', 'doctors', doctor_id, NULL FROM doctors
    UNION ALL SELECT 'clinic', 'treatment_types', treatment_type_id, NULL FROM treatment_types
    UNION ALL SELECT 'clinic', 'slots', slot_id, slot_time FROM slots
    UNION ALL SELECT 'clinic', 'appointments', appointment_id, appointment_date FROM appointments
    UNION ALL SELECT 'clinic', 'treatments', treatment_id, NULL FROM treatments
    UNION ALL SELECT 'marketplace', 'shop_users', user_id, NULL FROM shop_users
    UNION ALL SELECT 'marketplace', 'sellers', vendor_id, NULL FROM sellers
    UNION ALL SELECT 'marketplace', 'products', product_id, NULL FROM products
    UNION ALL SELECT 'marketplace', 'shop_orders', order_id, order_date FROM shop_orders
    UNION ALL SELECT 'marketplace', 'order_items', order_item_id, NULL FROM order_items
)
SELECT domain_name, table_name, coalesce(strftime(dated, '%Y-%m'), 'none') AS part_month,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM exported
GROUP BY ALL
"""
