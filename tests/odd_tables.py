"""Generate small random tables with nulls, duplicates, extreme values and one hot key.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from daybook.schemas import ARGUMENTS, LOADED_TABLES, REQUESTS, TABLES

NAMES = [
    "Ada",
    "ada ",
    "ADA",
    "Zoë",
    "zoe",
    "",
    " ",
    "カナ",
    "line\nbreak",
    "Bo",
    "Cy",
    "Di",
]
CONTACTS = [
    "é@example.test",
    "E@EXAMPLE.TEST",
    " e@example.test",
    "",
    "n/a",
    "555-0100",
]
AMOUNTS = [
    "0.00",
    "0.05",
    "-0.05",
    "10.05",
    "250.00",
    "-3.15",
    "799.99",
    "12.25",
    "41.00",
]
# In the test session's time zone, the first timestamp is in a DST gap and the second in an overlap.
TIMES = [
    datetime(2025, 9, 28, 2, 30),
    datetime(2025, 4, 6, 2, 30),
    datetime(2025, 9, 28, 3, 30),
    datetime(2025, 9, 28, 23, 59, 59),
    datetime(2025, 5, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 7, 1),
    datetime(2025, 1, 15, 9),
]
TABLE_SIZES = {
    "patients": 30,
    "doctors": 3,
    "treatment_types": 5,
    "slots": 150,
    "appointments": 60,
    "treatments": 80,
    "shop_users": 15,
    "sellers": 6,
    "products": 12,
    "shop_orders": 30,
    "order_items": 120,
}
# Raw strings for each data type, as (valid values, potentially invalid values).
RAW_VALUES_BY_TYPE = {
    "int": (["7", "-007", "2147483647"], ["2147483648", "1.0", " 1", "+1", "1\n", "१"]),
    "bigint": (["900", "-0900", "901"], ["9223372036854775808", "", "1e3", "#4"]),
    "decimal(10,2)": (
        ["1.005", "-1.005", "3", "-0.001"],
        ["99999999.995", ".5", "5.", "1,5"],
    ),
    "decimal(2,1)": (["4.25", "-9.94", "0"], ["9.95", "10", "NaN"]),
    "boolean": (["TRUE", "false", "0", "1"], ["yes", "t", "2", " true"]),
    "date": (
        ["2024-02-29", "0001-01-01", "1582-10-10"],
        ["2023-02-29", "0000-01-01", "2024-2-9"],
    ),
    "timestamp_ntz": (
        ["2025-09-28 02:30:00", "9999-12-31 23:59:59"],
        [
            "2025-01-01 24:00:00",
            "2025-01-01T09:00:00",
            "2025-01-01",
            "2025-01-01 09:00:60",
        ],
    ),
}


class EdgeCaseTableGenerator:
    """Generates all input tables from a seed; ``rows`` maps each table name to its rows."""

    def __init__(self, seed: int, requests: int = 1500):
        self.random = random.Random(seed)
        self.keys = {
            name: [1, *(3 * n - 9 for n in range(size - 2)), 2**40]
            for name, size in TABLE_SIZES.items()
        }
        self.rows = {
            name: [self._row(TABLES[name], k) for k in self.keys[name]]
            for name in TABLE_SIZES
        }
        self.rows["products"][0]["stock_qty"] = 60
        self.seqs = sorted(self.random.sample(range(-5000, 10**6), requests))
        self.log = {}
        for seq in self.seqs:
            self.log[seq] = self._request(seq)
        request_log = list(self.log.values())
        self.rows["requests"] = request_log + self.random.choices(
            request_log, k=requests // 10
        )
        for rows in self.rows.values():
            self.random.shuffle(rows)

    def _chance(self, probability):
        return self.random.random() < probability

    def _key_of(self, table_name):
        if self._chance(0.05):
            return 777_001
        return 1 if self._chance(1 / 3) else self.random.choice(self.keys[table_name])

    def _spelling(self, values):
        value = self.random.choice(values)
        return self.random.choice(
            [value] * 8 + [value.upper(), value.lower(), f"{value} ", ""]
        )

    def _value(self, field):
        choice = self.random.choice
        if not field.required and self._chance(0.04):
            return None
        if field.parent or field.name == "doctor_id":
            return self._key_of(field.parent or "doctors")
        if field.values:
            return self._spelling(field.values)
        if field.name in ("email", "contact_info"):
            return choice(CONTACTS + [f"user{n}@example.test" for n in range(12)])
        values_by_name = {
            "stock_qty": [0, -2, 5, 20, 2**31 - 1],
            "rating": [0, 1, 2, 3, 4, 4, 5, 5, 6],
        }
        values_by_type = {
            "string": NAMES,
            "int": [1, 1, 2, 2, 3, 5, 9, 0, -1, -4],
            "boolean": [True, False, False],
            "date": [date(1900, 1, 1), date(1980, 5, 5), date(1999, 12, 31)],
            "timestamp_ntz": TIMES[:1] * 4 + TIMES,
            "decimal(2,1)": [Decimal("4.5"), Decimal("-9.9")],
            "decimal(10,2)": [
                *map(Decimal, AMOUNTS * 3 + ["99999999.99", "-99999999.99"])
            ],
        }
        return choice(values_by_name.get(field.name) or values_by_type[field.type])

    def _row(self, table, key):
        row = {table.key: key} | {
            field.name: self._value(field) for field in table.fields[1:]
        }
        if table.name == "order_items" and self._chance(0.05):
            row["quantity"] = self.random.choice([2**31 - 1, -(2**31)])
        return self._keep_hot_stock_known(row)

    @staticmethod
    def _keep_hot_stock_known(row):
        if row.get("product_id") == 1 and row.get("quantity", 0) in (None, -(2**31)):
            row["quantity"] = 2
        return row

    def _request(self, seq):
        choice = self.random.choice
        kind = choice(
            [*ARGUMENTS, "place_order", "load_row", "load_row", "load_row", "Book", ""]
        )
        called_at = choice(TIMES)
        delay = timedelta(seconds=choice([0, 5, 3600, 3601, 400_000]))
        request = {"seq": seq, "kind": kind, "called_at": called_at}
        request["received_at"] = called_at + delay
        if kind == "load_row":
            return request | self._load()
        status_table = TABLES["billing" if kind == "add_bill" else "payments"]
        order_seqs = [
            row["seq"] for row in self.log.values() if row["kind"] == "place_order"
        ] or [0]
        overrides = {
            "called_at": called_at,
            "order_seq": choice(
                [None, None, choice(self.seqs), choice(order_seqs), choice(order_seqs)]
            ),
            "sales_month": choice(
                ["2025-06", "2025-09", "2025-09", "2025-05", "2025-6", "", None]
            ),
            "pay_method": self._value(TABLES["payments"]["pay_method"]),
            "payment_status": self._value(status_table["payment_status"]),
        }
        for name in ARGUMENTS.get(kind, ()):
            request[name] = (
                overrides[name] if name in overrides else self._value(REQUESTS[name])
            )
        return self._keep_hot_stock_known(request)

    def _load(self):
        table = self.random.choice(LOADED_TABLES)
        included_fields = [field for field in table.fields if not self._chance(0.08)]
        raw_record = {
            field.name: self._raw_text(table, field) for field in included_fields
        }
        payload = json.dumps(
            raw_record | {"extra": "ignored"}, ensure_ascii=self._chance(0.5)
        )
        if self._chance(0.06):
            payload = self.random.choice(
                [None, "", "[]", "null", payload[:-1], f"{payload} x"]
            )
        return {
            "target_table": None if self._chance(0.02) else table.name,
            "payload": payload,
        }

    def _raw_text(self, table, field):
        if self._chance(0.04):
            return None
        if field.length and self._chance(0.1):
            return "🌿" * (field.length + self.random.choice([0, 1]))
        if field.type == "string":
            return self._value(field)
        valid_values, edge_case_values = RAW_VALUES_BY_TYPE[field.type]
        if self._chance(0.1):
            return self.random.choice(edge_case_values)
        if field.parent or (field.name == table.key and self._chance(0.4)):
            return str(self._key_of(field.parent or table.name))
        return self.random.choice(valid_values)
