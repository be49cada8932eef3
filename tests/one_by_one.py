"""Sequential pure-Python reference models for testing the clinic and marketplace jobs."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from daybook.schemas import TABLES

MAX_BILL_AMOUNT = Decimal("99999999.99")
MAX_SALES_AMOUNT = Decimal("9999999999.99")


class RequestRejectedError(Exception):
    """Raised with the rejection reason before a request modifies any state."""


class ReferenceModel:
    """In-memory tables indexed by primary key. Subclasses define one handler per request kind."""

    def __init__(self, rows_by_table, kinds):
        self.tables = defaultdict(dict)
        for table_name, table_rows in rows_by_table.items():
            self.tables[table_name] = {
                row[TABLES[table_name].key]: dict(row) for row in table_rows
            }
        self.reasons = {}
        for seq, request in sorted(self.tables["requests"].items()):
            if request["kind"] in kinds:
                try:
                    self.reasons[seq] = getattr(self, request["kind"])(**request)
                except RequestRejectedError as error:
                    self.reasons[seq] = str(error)

    def rows(self, table_name):
        return [
            tuple(row[c] for c in TABLES[table_name].columns)
            for row in self.tables[table_name].values()
        ]

    def find(self, table_name, **filters):
        return [
            row
            for row in self.tables[table_name].values()
            if filters.items() <= row.items()
        ]

    def insert(self, table_name, *values):
        key = max(self.tables[table_name], default=0) + 1
        self.tables[table_name][key] = dict(
            zip(TABLES[table_name].columns, (key, *values), strict=True)
        )
        return key

    def require(self, condition, reason):
        if not condition:
            raise RequestRejectedError(reason)

    def require_known(self, key, table_name, reason):
        self.require(key is None or key in self.tables[table_name], reason)


class ClinicModel(ReferenceModel):
    def __init__(
        self, rows_by_table, kinds=("book", "book_treat", "make_bill", "add_bill")
    ):
        super().__init__(rows_by_table, kinds)

    def cost_of(self, patient_id):
        appointment_ids = {
            row["appointment_id"]
            for row in self.find("appointments", patient_id=patient_id)
        }
        treatments = self.tables["treatments"].values()
        return sum(
            (
                t["treatment_cost"]
                for t in treatments
                if t["appointment_id"] in appointment_ids
            ),
            Decimal(),
        )

    def slot_for(self, patient_id, doctor_id, slot_time):
        free_slots = self.find(
            "slots", doctor_id=doctor_id, slot_time=slot_time, is_booked=False
        )
        self.require(free_slots, "no_slot")
        self.require(patient_id in self.tables["patients"], "bad_patient")
        return min(free_slots, key=lambda slot: slot["slot_id"])

    def book(self, patient_id, doctor_id, slot_time, **_):
        self.slot_for(patient_id, doctor_id, slot_time)["is_booked"] = True
        self.insert("appointments", patient_id, doctor_id, slot_time, "Scheduled", None)

    def book_treat(
        self,
        patient_id,
        doctor_id,
        slot_time,
        treatment_type_id,
        treatment_cost,
        **request,
    ):
        slot = self.slot_for(patient_id, doctor_id, slot_time)
        self.require(
            treatment_type_id in self.tables["treatment_types"], "bad_treatment"
        )
        self.require(treatment_cost is not None, "bad_treatment")
        slot["is_booked"] = True
        appointment = (patient_id, doctor_id, slot_time, "Scheduled", slot["slot_id"])
        appointment_id = self.insert("appointments", *appointment)
        self.insert(
            "treatments",
            appointment_id,
            treatment_type_id,
            treatment_cost,
            request["notes"],
        )
        total_cost = self.cost_of(patient_id)
        if abs(total_cost) <= MAX_BILL_AMOUNT:
            for bill in self.find("billing", patient_id=patient_id):
                bill["total_amount"] = total_cost

    def make_bill(self, patient_id, **_):
        self.require(patient_id in self.tables["patients"], "bad_patient")
        self.require(abs(self.cost_of(patient_id)) <= MAX_BILL_AMOUNT, "overflow")
        self.insert("billing", patient_id, self.cost_of(patient_id), "Pending")

    def add_bill(self, patient_id, amount, payment_status, **_):
        self.require(patient_id in self.tables["patients"], "bad_patient")
        self.require(amount is not None, "missing_value")
        self.insert("billing", patient_id, amount, payment_status)


class MarketplaceModel(ReferenceModel):
    def __init__(
        self,
        rows_by_table,
        kinds=("place_order", "add_payment", "add_review", "calculate_commission"),
        deductions=1,
        audit_updates=True,
    ):
        self.deductions = deductions
        self.audit_updates = audit_updates
        self.order_of = {}
        super().__init__(rows_by_table, kinds)

    def change_product(self, product, called_at, **updates):
        product.update(updates)
        owner_id = (
            self.tables["sellers"].get(product.get("vendor_id"), {}).get("user_id")
        )
        if self.audit_updates and owner_id is not None:
            self.insert("audit_log", owner_id, "Update Product", "Products", called_at)

    def place_order(self, seq, called_at, customer_id, product_id, quantity, **_):
        product = self.tables["products"].get(product_id, {})
        can_check_stock = product.get("stock_qty") is not None and quantity is not None
        self.require(
            not can_check_stock or product["stock_qty"] >= quantity,
            "insufficient_stock",
        )
        self.require_known(customer_id, "shop_users", "bad_customer")
        self.require_known(product_id, "products", "bad_product")
        self.order_of[seq] = self.insert(
            "shop_orders", customer_id, called_at, "Placed"
        )
        self.insert(
            "order_items",
            self.order_of[seq],
            product_id,
            quantity,
            product.get("price"),
        )
        for _ in range(self.deductions):
            remaining_stock = (
                product["stock_qty"] - quantity if can_check_stock else None
            )
            self.change_product(product, called_at, stock_qty=remaining_stock)
        self.insert("audit_log", customer_id, "PlaceOrder", "Orders", called_at)

    def add_payment(self, order_id, order_seq, amount, **request):
        enum_values = []
        for column in ("pay_method", "payment_status"):
            allowed = {
                value.lower(): value for value in TABLES["payments"][column].values
            }
            self.require(
                request[column] is None or request[column].lower() in allowed,
                "bad_enum",
            )
            enum_values.append(request[column] and allowed[request[column].lower()])
        if order_seq is not None:
            self.require(order_seq in self.order_of, "bad_order")
            order_id = self.order_of[order_seq]
        self.require_known(order_id, "shop_orders", "bad_order")
        self.insert("payments", order_id, amount, *enum_values)

    def add_review(self, called_at, customer_id, product_id, rating, comment_text, **_):
        order_ids = {
            order["order_id"]
            for order in self.find("shop_orders", customer_id=customer_id)
        }
        order_items = self.find("order_items", product_id=product_id)
        self.require(None not in (customer_id, product_id), "not_purchased")
        self.require(
            any(item["order_id"] in order_ids for item in order_items), "not_purchased"
        )
        self.require(rating is None or 1 <= rating <= 5, "bad_rating")
        self.insert("reviews", product_id, customer_id, rating, comment_text, called_at)
        ratings = [
            r["rating"]
            for r in self.find("reviews", product_id=product_id)
            if r["rating"]
        ]
        avg_rating = (
            round_half_up(Decimal(sum(ratings)) / len(ratings), "0.1")
            if ratings
            else None
        )
        self.change_product(
            self.tables["products"].get(product_id, {}),
            called_at,
            avg_rating=avg_rating,
        )

    def calculate_commission(self, vendor_id, sales_month, **_):
        sales = Decimal()
        for item in self.tables["order_items"].values():
            item_vendor_id = (
                self.tables["products"].get(item["product_id"], {}).get("vendor_id")
            )
            order_date = (
                self.tables["shop_orders"].get(item["order_id"], {}).get("order_date")
            )
            is_complete = None not in (
                item_vendor_id,
                order_date,
                item["quantity"],
                item["item_price"],
            )
            if is_complete and (item_vendor_id, f"{order_date:%Y-%m}") == (
                vendor_id,
                sales_month,
            ):
                sales += item["quantity"] * item["item_price"]
        self.require(abs(sales) <= MAX_SALES_AMOUNT, "overflow")
        self.require_known(vendor_id, "sellers", "bad_vendor")
        self.insert(
            "commissions",
            vendor_id,
            sales_month,
            sales,
            round_half_up(sales / 10, "0.01"),
        )


def round_half_up(value, unit):
    return value.quantize(Decimal(unit), ROUND_HALF_UP)
