"""Generate seeded shop data with low key cardinality and many edge cases to test rule interactions.

All data is synthetic, including the passwords and the deliberately invalid values.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests import making
from tillhouse.schema import DATE, ORDER_STATUSES, TABLES, TEXT, Field

PRODUCT_NAMES = [
    "Tarnuvi Pleat X4 5G",
    "Qessal Cable K1",
    "Velmoq Cable B2",
    "Velmoq uSlab 100%",
    "Étui a_b",
    "AC\\DC (x.y) ",
    "two\nlines 🙂",
    "",
]
KEYWORDS = [
    "",
    "%",
    "_",
    "USLAB",
    "étui",
    "a_b",
    "a\\_b",
    "100\\%",
    "100\\",
    "c\\\\d",
    "o_l",
    "(x.",
    "v%b2",
    "🙂",
    "none",
]
CATEGORY_NAMES = ["Laptop", "Accessory", "Smartwatch", "Accessory", "laptop", "x" * 51]
STATUSES = [*ORDER_STATUSES, *["delivered"] * 4, None, "Delivered"]
PASSWORDS = [
    "token-a",
    "token-b",
    "token-c",
    "",
    "p" * 50,
    "p" * 50 + "  ",
    "p" * 51,
    None,
]
COMMENTS = [None, "", "  ", "Good", "NOT good\nat all", "c" * 200 + "  ", "c" * 201]
MEDIA = [None, None, None, "image", "video", "image", "video", "gif"]
MALFORMED_OVERRIDES = [
    {"op": "update"},
    {"table_name": "Orders"},
    {"new_row": None},
    {"old_productid": None},
]

EDGE_CASE_NUMBERS = [
    "",
    " 07 ",
    "+3",
    "-1",
    "0",
    "1.5",
    "\t2",
    "２",
    "1e1",
    "32768",
    "2147483648",
    "9" * 20,
    None,
]
EDGE_CASE_VALUES = {
    DATE: [
        "",
        " 2024-02-29 ",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "2023-7-1",
        "2023-07-01T00",
        None,
    ],
    TABLES["products"]["display_size"].type: [
        "99.995",
        "-99.994",
        "6.125",
        "7.",
        ".5",
        "15,6",
        *EDGE_CASE_NUMBERS,
    ],
}
TYPICAL_VALUES = {
    "gender": ["F", "M ", "F", "M", "x"],
    "order_status": list(ORDER_STATUSES),
    "payment_method": ["COD", "bank transfer"],
    "media1": ["image"],
    "media2": ["video"],
    "original_price": ["1999", "5000000000"],
    "password": ["token-a"],
}


def generate_random_shop(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven tables and five logs."""
    return _ShopGenerator(Random(seed)).tables()


class _ShopGenerator:
    """Generate random rows. ID ranges slightly exceed the tables' to create orphaned foreign keys."""

    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.pick = rng.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def an_id(self, max_id: int) -> int:
        return 1 if self.chance(0.25) else self.random.randint(1, max_id)

    def ids(self) -> dict[str, int]:
        max_ids = {"categoryid": 7, "productid": 26, "customerid": 13, "orderid": 66}
        return {name: self.an_id(max_id) for name, max_id in max_ids.items()}

    def a_day(self) -> date:
        return date(2023, 4, 10) + timedelta(self.random.randrange(80))

    def a_product(self, productid: int) -> dict:
        return making.make_product(
            productid,
            self.pick([99, 199, 2500, 2500, 19_999_999, 45_000_000, 45_000_000, -250]),
            categoryid=self.pick([1, 1, 2, 3, 4, self.ids()["categoryid"]]),
            product_name=PRODUCT_NAMES[productid % len(PRODUCT_NAMES)],
            memory=self.pick([8, 8, 16, None]),
            display_size=self.pick(
                [Decimal("15.6"), Decimal("15.6"), Decimal(10), None]
            ),
            discount=self.pick([0, 0, 0, 10, 10, 10, 35, 99, 100]),
            manufacturer=self.pick(["Velmoq", "Velmoq", "Velmoq ", None]),
            opening_stock=self.pick([None, 0, *range(10, 40, 3)]),
        )

    def a_customer(self, customerid: int) -> dict:
        return making.make_customer(
            customerid,
            phone=self.pick(["0000000000", "", *map(str, range(9))]),
            bank_account=self.pick([None, "", "0000000000", *map(str, range(9))]),
            gender=(
                "F" if customerid == 1 else self.pick(["F", "M", "M ", None, None, "x"])
            ),
        )

    def an_order(self, orderid: int) -> dict:
        return making.make_order(
            orderid,
            None if self.chance(0.1) else self.ids()["customerid"],
            self.pick(STATUSES),
            order_date=self.a_day(),
            payment_method=(
                "cash" if self.chance(0.04) else self.pick(["COD", "bank transfer"])
            ),
        )

    def a_line(self, table: str) -> dict:
        ids = self.ids()
        quantity = self.pick([1, 1, 1, 1, 2, 2, 3, 5, 7, 0, -1])
        return {**{name: ids[name] for name in TABLES[table].key}, "quantity": quantity}

    def a_review(self, purchases: list[tuple[int, int]]) -> dict:
        return making.make_review(
            *self.pick(purchases),
            self.pick([1, 2, 3, 4, 5, 5, 5, 6]),
            comments=self.pick(COMMENTS),
            feedback_date=self.pick([None, self.a_day(), self.a_day()]),
            media1=self.pick(MEDIA),
            media2=self.pick(MEDIA),
        )

    def a_change(self, seq: int, state: dict[str, list[dict]]) -> dict:
        table = self.pick(
            ["orderlines"] * 4 + ["orders"] * 3 + ["cartlines"] * 2 + ["products"]
        )
        existing_row = self.pick(state[table])
        if table == "orders":
            random_row = self.an_order(self.ids()["orderid"])
        elif table == "products":
            random_row = self.a_product(self.ids()["productid"])
        else:
            random_row = self.a_line(table)
        weighted_columns = {
            "orders": ["order_status"] * 9,
            "products": ["discount", "original_price"] * 5,
        }
        column = self.pick([*random_row, *weighted_columns.get(table, [])])
        updated_row = existing_row | {column: random_row[column]}
        old, new = self.pick(
            [(None, random_row)] * 2
            + [(existing_row, None)]
            + [(existing_row, updated_row)] * 4
        )
        if new:
            state[table].append(new)

        row = making.make_change(seq, table, old or random_row, new or random_row)
        row["op"] = "UPDATE" if old and new else "INSERT" if new else "DELETE"
        row["ts"] = making.at_minute(10 * (seq + self.random.randint(-12, 12)))
        if self.chance(0.08):
            row |= self.pick(MALFORMED_OVERRIDES)
        return row

    def a_cell(self, field: Field) -> str | None:
        if self.chance(0.06):
            if field.type == TEXT:
                return self.pick(
                    [None, "", "é" * field.limit + "  ", "🙂" * (field.limit + 1)]
                )
            return self.pick(EDGE_CASE_VALUES.get(field.type, EDGE_CASE_NUMBERS))
        if field.name == "username":
            return f"user{self.random.randint(10, 22)}"
        return self.pick(
            TYPICAL_VALUES.get(
                field.name, ["2023-07-04" if field.type == DATE else "3"]
            )
        )

    def a_statement(
        self, statement_id: int, purchases: list[tuple[int, int]]
    ) -> list[dict]:
        table = TABLES[self.pick([*TABLES, "orderlines", "orderlines", "customers"])]
        rows = []
        for row_offset in range(self.pick([1, 1, 2, 3])):
            ids = self.ids()
            if table.name == "feedback":
                ids["customerid"], ids["productid"] = self.pick(purchases)
            if self.chance(0.1):
                ids[self.pick(list(ids))] = None
            included_fields = [
                f
                for f in table.writable
                if not f.parent
                and self.chance(0.97 if f.required and not f.default else 0.6)
            ]
            row_id = 3 * (statement_id ^ 5) + row_offset
            cells = {field.name: self.a_cell(field) for field in included_fields}
            row = making.insert(row_id, table.name, statement_id, **ids, **cells)
            extra_cells = [
                None,
                {"col": None, "val": "1"},
                {"col": "quantity", "val": "x"},
                {"col": "Rate", "val": "9"},
            ]
            row["cells"] = (
                None if self.chance(0.02) else [*row["cells"], self.pick(extra_cells)]
            )
            if self.chance(0.02):
                row["table_name"] = "carts"
            rows.append(row | {"ts": making.at_minute(20 * statement_id)})
        return rows

    def as_arrived(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and shuffle the rows to simulate at-least-once, out-of-order delivery."""
        delivered_rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(delivered_rows)
        return delivered_rows

    def tables(self) -> dict[str, list[dict]]:
        def deduplicate_by_key(table: str, rows: list[dict]) -> list[dict]:
            return list(
                {tuple(row[c] for c in TABLES[table].key): row for row in rows}.values()
            )

        snapshot = {
            "categories": [
                making.make_category(n, name)
                for n, name in enumerate(CATEGORY_NAMES, 1)
            ],
            "products": [
                making.make_product(1, opening_stock=90),
                *map(self.a_product, range(2, 25)),
            ],
            "customers": [self.a_customer(n) for n in range(1, 13)],
            "orders": [self.an_order(n) for n in range(1, 61)],
            "orderlines": deduplicate_by_key(
                "orderlines", [self.a_line("orderlines") for _ in range(240)]
            ),
            "cartlines": deduplicate_by_key(
                "cartlines", [self.a_line("cartlines") for _ in range(40)]
            ),
        }
        customer_by_order = {
            row["orderid"]: row["customerid"] for row in snapshot["orders"]
        }
        purchases = [
            (customer_by_order.get(row["orderid"]) or 13, row["productid"])
            for row in snapshot["orderlines"]
        ]
        snapshot["feedback"] = deduplicate_by_key(
            "feedback", [self.a_review(purchases) for _ in range(80)]
        )

        state = {name: list(rows) for name, rows in snapshot.items()}
        ops = ["INSERT"] * 6 + ["UPDATE"] * 4 + ["insert"]
        null_overrides = [{}] * 12 + [{"customerid": None}, {"rate": None}]
        submissions = [
            making.make_submission(n, self.pick(ops), self.a_review(purchases))
            | self.pick(null_overrides)
            for n in range(0, 4000, 20)
        ]
        call_specs = [
            *[("search", keyword) for keyword in (*KEYWORDS, None, "USLAB")],
            *[
                ("purchase_history", name)
                for name in ("user1", "user2", "user2", "USER3", "", None)
            ],
            *[("detail_order", orderid) for orderid in (1, 2, 2, 63, 999, None)],
            *[
                ("bestseller", name)
                for name in ("Laptop", "Accessory", "Drone", "' OR ''='", None)
            ],
            ("Search", "a"),
        ]
        usernames = ["user1"] * 6 + [
            "user2",
            "user3",
            "user14",
            "user15",
            "user16",
            "User1",
            None,
        ]
        weighted_passwords = PASSWORDS[:3] * 3 + PASSWORDS
        logs = {
            "changes": [self.a_change(seq, state) for seq in range(400)],
            "inserts": [
                row for n in range(200) for row in self.a_statement(n, purchases)
            ],
            "submissions": submissions,
            "calls": [
                making.make_call(n, *call_spec)
                for n, call_spec in enumerate(call_specs)
            ],
            "passwords": [
                making.make_password_request(
                    n,
                    self.pick(usernames),
                    self.pick(weighted_passwords),
                    self.pick(weighted_passwords),
                )
                for n in range(0, 4000, 25)
            ],
        }
        return snapshot | {name: self.as_arrived(rows) for name, rows in logs.items()}
