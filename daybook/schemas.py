"""Schema definitions for every table: types, lengths, allowed values, defaults and keys.

This module is the single source of truth for readers, loaders and data quality checks.
"""

from dataclasses import dataclass

ID = "bigint"
MONEY = "decimal(10,2)"
SALES = "decimal(12,2)"
TOTAL = "decimal(38,2)"
RATING_TYPE = "decimal(2,1)"
TIME = "timestamp_ntz"

# Allowed values for enum columns, in their canonical spelling.
GENDERS = ("Male", "Female", "Other")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
BILL_STATUSES = ("Paid", "Unpaid", "Pending")
USER_ROLES = ("Admin", "Vendor", "Customer")
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled")
PAY_METHODS = ("Card", "UPI", "COD", "Wallet")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed")
RATING_RANGE = (1, 5)

# A table that has one of these columns is partitioned by it on write.
PART_MONTH = "part_month"
PART_KIND = "part_kind"

# Sentinel default: use the timestamp of the request that inserts the row.
CALL_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` names the table that a foreign key references. ``widens_to`` is the wider type
    that jobs use for calculations and output when values can overflow the input type.
    """

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    length: int | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    default: object = None
    widens_to: str | None = None


class Table:
    """A table definition whose first field is the key.

    A ``stored`` table must exist in the input; other tables are empty until a job writes them.
    ``dated_by`` is the column used to partition the table by month. ``identity`` lists the
    composite key columns when the first field alone does not uniquely identify a row.
    """

    def __init__(
        self,
        name: str,
        *fields: Field,
        stored: bool = False,
        dated_by: str | None = None,
        identity: list[str] | None = None,
    ):
        self.name = name
        self.fields = fields
        self.stored = stored
        self.dated_by = dated_by
        self.key = fields[0].name
        self.identity = identity or [self.key]
        self.columns = [field.name for field in fields]

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def __repr__(self) -> str:
        return f"Table({self.name})"

    def pick(self, *columns: str) -> list[Field]:
        """Return the named fields for reuse in another table definition."""
        return [self[column] for column in columns]

    def extended(self, *fields: Field) -> "Table":
        """Return a copy of this table definition with the given fields appended."""
        options = {
            "stored": self.stored,
            "dated_by": self.dated_by,
            "identity": self.identity,
        }
        return Table(self.name, *self.fields, *fields, **options)

    @property
    def schema(self) -> str:
        """The DDL schema string for Spark readers, using widened types where declared."""
        return ", ".join(
            f"`{field.name}` {field.widens_to or field.type}" for field in self.fields
        )


PATIENTS = Table(
    "patients",
    Field("patient_id", ID),
    Field("patient_name", length=100, required=True),
    Field("dob", "date", required=True),
    Field("gender", values=GENDERS),
    Field("contact_info", length=255),
    stored=True,
)
DOCTORS = Table(
    "doctors",
    Field("doctor_id", ID),
    Field("doctor_name", length=100, required=True),
    Field("specialty", length=100),
    stored=True,
)
TREATMENT_TYPES = Table(
    "treatment_types",
    Field("treatment_type_id", ID),
    Field("treatment_name", length=100, required=True, unique=True),
    Field("standard_cost", MONEY, required=True),
    stored=True,
)
SLOTS = Table(
    "slots",
    Field("slot_id", ID),
    Field("doctor_id", ID, required=True, parent="doctors"),
    Field("slot_time", TIME, required=True),
    Field("is_booked", "boolean", default=False),
    stored=True,
    dated_by="slot_time",
)
APPOINTMENTS = Table(
    "appointments",
    Field("appointment_id", ID),
    Field("patient_id", ID, required=True, parent="patients"),
    Field("doctor_id", ID, required=True, parent="doctors"),
    Field("appointment_date", TIME, required=True),
    Field("appointment_status", values=APPOINTMENT_STATUSES),
    Field("slot_id", ID, parent="slots"),
    stored=True,
    dated_by="appointment_date",
)
TREATMENTS = Table(
    "treatments",
    Field("treatment_id", ID),
    Field("appointment_id", ID, required=True, parent="appointments"),
    Field("treatment_type_id", ID, required=True, parent="treatment_types"),
    Field("treatment_cost", MONEY, required=True),
    Field("notes"),
    stored=True,
)
BILLING = Table(
    "billing",
    Field("bill_id", ID),
    Field("patient_id", ID, required=True, parent="patients"),
    Field("total_amount", MONEY, required=True),
    Field("payment_status", values=BILL_STATUSES),
)

SHOP_USERS = Table(
    "shop_users",
    Field("user_id", ID),
    Field("user_name", length=100),
    Field("email", length=100, unique=True),
    Field("user_role", required=True, values=USER_ROLES),
    stored=True,
)
SELLERS = Table(
    "sellers",
    Field("vendor_id", ID),
    Field("user_id", ID, unique=True, parent="shop_users"),
    Field("company_name", length=150),
    Field("vendor_rating", RATING_TYPE),
    stored=True,
)
PRODUCTS = Table(
    "products",
    Field("product_id", ID),
    Field("vendor_id", ID, parent="sellers"),
    Field("product_name", length=100),
    Field("price", MONEY),
    Field("stock_qty", "int", widens_to="bigint"),
    Field("category", length=50),
    Field("avg_rating", RATING_TYPE),
    stored=True,
)
SHOP_ORDERS = Table(
    "shop_orders",
    Field("order_id", ID),
    Field("customer_id", ID, parent="shop_users"),
    Field("order_date", TIME, default=CALL_TIME),
    Field("order_status", values=ORDER_STATUSES, default="Placed"),
    stored=True,
    dated_by="order_date",
)
ORDER_ITEMS = Table(
    "order_items",
    Field("order_item_id", ID),
    Field("order_id", ID, parent="shop_orders"),
    Field("product_id", ID, parent="products"),
    Field("quantity", "int"),
    Field("item_price", MONEY),
    stored=True,
)
PAYMENTS = Table(
    "payments",
    Field("payment_id", ID),
    Field("order_id", ID, parent="shop_orders"),
    Field("amount", MONEY),
    Field("pay_method", values=PAY_METHODS),
    Field("payment_status", values=PAYMENT_STATUSES, default="Pending"),
)
REVIEWS = Table(
    "reviews",
    Field("review_id", ID),
    Field("product_id", ID, parent="products"),
    Field("customer_id", ID, parent="shop_users"),
    Field("rating", "int"),
    Field("comment_text"),
    Field("review_date", TIME, default=CALL_TIME),
    dated_by="review_date",
)
COMMISSIONS = Table(
    "commissions",
    Field("commission_id", ID),
    Field("vendor_id", ID, parent="sellers"),
    Field("sales_month", length=7),
    Field("total_sales", SALES),
    Field("commission_amount", SALES),
)
AUDIT_LOG = Table(
    "audit_log",
    Field("log_id", ID),
    Field("user_id", ID, parent="shop_users"),
    Field("action", length=50),
    Field("table_affected", length=50),
    Field("logged_at", TIME, default=CALL_TIME),
    dated_by="logged_at",
)

REQUESTS = Table(
    "requests",
    Field("seq", ID),
    Field("kind", required=True),
    Field("called_at", TIME, required=True),
    Field("received_at", TIME, required=True),
    Field("patient_id", ID, parent="patients"),
    Field("doctor_id", ID),
    Field("slot_time", TIME),
    Field("treatment_type_id", ID, parent="treatment_types"),
    Field("treatment_cost", MONEY),
    Field("notes"),
    Field("customer_id", ID, parent="shop_users"),
    Field("product_id", ID, parent="products"),
    Field("quantity", "int"),
    Field("price", MONEY),
    Field("rating", "int"),
    Field("comment_text"),
    Field("vendor_id", ID, parent="sellers"),
    Field("sales_month"),
    Field("order_id", ID, parent="shop_orders"),
    Field("order_seq", ID),
    Field("amount", MONEY),
    Field("pay_method"),
    Field("payment_status"),
    Field("target_table"),
    Field("payload"),
    stored=True,
)

# The outcome of each processed request, with the key of the row it inserted.
OUTCOMES = Table(
    "outcomes",
    Field("seq", ID),
    Field("kind"),
    Field("accepted", "boolean"),
    Field("reason"),
    Field("message"),
    Field("new_id", ID),
)

# Request log columns used by each request kind, in addition to seq and kind.
ARGUMENTS = {
    "book": ("patient_id", "doctor_id", "slot_time"),
    "book_treat": (
        "patient_id",
        "doctor_id",
        "slot_time",
        "treatment_type_id",
        "treatment_cost",
        "notes",
    ),
    "make_bill": ("patient_id",),
    "add_bill": ("patient_id", "amount", "payment_status"),
    "place_order": ("called_at", "customer_id", "product_id", "quantity"),
    "add_payment": ("order_id", "order_seq", "amount", "pay_method", "payment_status"),
    "add_review": ("called_at", "customer_id", "product_id", "rating", "comment_text"),
    "calculate_commission": ("vendor_id", "sales_month"),
    "update_product": ("called_at", "product_id", "price", "quantity"),
    "load_row": ("called_at", "target_table", "payload"),
}

# Unbounded text arguments that never affect an outcome. They are fetched last, for accepted rows.
LONG_TEXT_COLUMNS = {"book_treat": "notes", "add_review": "comment_text"}

DOMAINS = {
    "clinic": (
        PATIENTS,
        DOCTORS,
        TREATMENT_TYPES,
        SLOTS,
        APPOINTMENTS,
        TREATMENTS,
        BILLING,
    ),
    "marketplace": (
        SHOP_USERS,
        SELLERS,
        PRODUCTS,
        SHOP_ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        COMMISSIONS,
        AUDIT_LOG,
    ),
}
DOMAIN_TABLES = [table for tables in DOMAINS.values() for table in tables]
STORED_TABLES = [table for table in DOMAIN_TABLES if table.stored]
TABLES = {table.name: table for table in (*DOMAIN_TABLES, REQUESTS, OUTCOMES)}

# Tables loaded from raw rows. Imported rows keep their source keys; the rest get generated keys.
IMPORTED_TABLES = (APPOINTMENTS, SHOP_ORDERS)
GENERATED_KEY_TABLES = (
    PATIENTS,
    DOCTORS,
    TREATMENT_TYPES,
    SLOTS,
    SHOP_USERS,
    SELLERS,
    PRODUCTS,
)
LOADED_TABLES = (*GENERATED_KEY_TABLES, *IMPORTED_TABLES)
