"""Small raw tables covering source data edge cases: frequent nulls, duplicates, ties, malformed strings,
and hot keys that hold a third of all rows. All values, including tax IDs and addresses, are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.rows import at, item, append_raw_file

SEGMENTS = ["basic", "plus", "PLUS", "top", "twin", "gone", "unlisted"]
REGIONS = ["North", "north", " North", "Süd", ""]
ORDER_STATUSES = [
    "completed",
    "pending",
    "cancelled",
    "Cancelled",
    "RETURNED",
    "returned",
    " returned",
    "",
    "lost",
]
TICKET_STATUSES = ["open", "closed", "Resolved", "closed ", "", "parked"]
REASONS = ["Too late", " too late ", "ÉCHEC", "échec", "", "  ", "\t", "two\nlines"]
INVALID_TIMESTAMPS = [
    "",
    "  ",
    "soon",
    "2025-02-30",
    "2025-13-01 00:00:00",
    "01/03/2025",
    "1740000000.5",
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "[ ]",
    "no products",
    '[{"id": "P1", "qty": 1}, {"id": "P',
    "[null]",
    "7",
]


def odd_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "customers": [generator.customer(row_id) for row_id in range(90)],
        "customer_changes": generator.change_log(generator.customer_change, ids=110),
        "loyalty_segments": generator.segments(),
        "ret_customers": [generator.account(row_id) for row_id in range(12)],
        "ret_orders": [generator.business_order(row_id) for row_id in range(150)],
        "ret_orders_text": [generator.text_order(row_id) for row_id in range(80)],
        "ret_tickets": [generator.ticket(row_id) for row_id in range(120)],
        "sales_orders": generator.shop_orders(),
        "sales_order_changes": generator.change_log(generator.order_change, ids=300),
        "sales_orders_json": [generator.json_order(row_id) for row_id in range(80)],
        "ret_order_costs": [generator.order_cost(row_id) for row_id in range(10, 160)],
    }


def write_raw_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as two files and return the data directory path."""
    for name, rows in tables.items():
        append_raw_file(data_dir, name, rows[::2])
        append_raw_file(data_dir, name, rows[1::2])
    return str(data_dir)


class _RowGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def pick(self, options):
        return self.maybe(self.choice(options))

    def skewed(self, num_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(num_keys)

    def moment(self, start_date: str = "2024-11-20", days: int = 222) -> datetime:
        time_of_day = self.choice(
            [timedelta(0), timedelta(0), timedelta(hours=23, minutes=59, seconds=59.5)]
        )
        return at(start_date) + timedelta(days=self.randrange(0, days, 5)) + time_of_day

    def time_text(self, timestamp: datetime) -> str | None:
        variants = [
            str(int(timestamp.timestamp())),
            timestamp.isoformat(),
            f" {timestamp:%Y-%m-%d %H:%M:%S}\t",
        ]
        variants += [
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}-07:00",
            self.choice(INVALID_TIMESTAMPS),
        ]
        return self.pick(variants)

    def loaded(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "_synced_at": self.moment(),
            "_deleted": self.maybe(self.random() < 0.1),
        }

    def product_id(self) -> str | None:
        return self.maybe(f"P{self.skewed(14)}")

    def some(self, make_element) -> list | None:
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.choice([0, 1, 2, 3, 3, 7]))]
        )

    def product(self) -> dict:
        price = self.pick([0.0, -2.5, 0.125, 4.0, 19.75])
        qty = self.pick([0, -1, 1, 2, 2, 9])
        return item(
            self.product_id(), price, qty, self.pick(["Mug", "mug ", "Tasse ☕", ""])
        )

    def shop_order(self, order_id: int, ordered_at: datetime | None = None) -> dict:
        return self.loaded(order_id) | {
            "order_number": self.maybe(f"N{self.skewed(400)}"),
            "order_datetime": self.time_text(ordered_at or self.moment()),
            "customer_id": self.pick([f"C{self.skewed(45)}"] * 9 + ["c1", ""]),
            "number_of_line_items": self.pick([0, 1, 2, 3]),
            "ordered_products": self.some(self.product),
            "clicked_items": self.some(
                lambda: {
                    "product_id": self.product_id(),
                    "click_count": self.pick([0, 3]),
                }
            ),
            "promo_info": self.some(
                lambda: {
                    "promo_id": "X",
                    "product_id": self.product_id(),
                    "discount": 0.5,
                }
            ),
        }

    def shop_orders(self) -> list[dict]:
        orders = [self.shop_order(order_id) for order_id in range(220)]
        return orders + [order | {"id": 1000 + order["id"]} for order in orders[:15]]

    def json_order(self, order_id: int) -> dict:
        order = self.shop_order(order_id)
        valid_json = json.dumps(
            order["ordered_products"], indent=self.choice([None, 1])
        )
        return order | {
            "order_datetime": self.pick([0, -1, 1_740_000_000_123, 2**62]),
            "ordered_products": self.pick(
                [
                    valid_json,
                    json.dumps(self.product()),
                    self.choice(MALFORMED_PAYLOADS),
                ]
            ),
        }

    def customer(self, row_id: int) -> dict:
        return self.loaded(row_id) | {
            "customer_id": self.pick([f"C{self.skewed(40)}"] * 19 + [""]),
            "customer_name": self.pick(["Ada", "Åke"]),
            "loyalty_segment": self.pick(SEGMENTS),
            "region": self.pick(REGIONS),
            "city": self.maybe("Town"),
            "ship_to_address": self.pick(
                [f"{self.randrange(200)} Lane"] * 8 + ["Locker", " "]
            ),
            "tax_id": self.pick([None, None, None, "", f"T{self.randrange(30)}"]),
            "units_purchased": self.pick([-1, 0, 9, 10, 11, 50, 900]),
            "valid_from": self.maybe(self.moment(days=60)),
            "valid_to": self.maybe(self.moment(days=60)),
        }

    def order_change(self, order_id: int) -> dict:
        return self.shop_order(order_id, self.moment("2025-06-10", 110)) | {
            "sales_channel": self.pick(["web", "app"])
        }

    def customer_change(self, row_id: int) -> dict:
        if self.random() < 0.1:
            return {"id": row_id, "_removed": True}
        return self.customer(row_id) | {
            "region": "North",
            "_removed": self.maybe(False),
        }

    def change_log(self, make_change, ids: int) -> list[dict]:
        """Generate a change log with out-of-order sync times, some duplicates, and one heavily duplicated change."""
        log = [
            make_change(self.skewed(ids))
            | {"change_id": change_id, "_synced_at": self.moment("2025-07-02", 90)}
            for change_id in range(160)
        ]
        log += self.sample(log, 15) + [log[40]] * 60
        self.shuffle(log)
        return log

    def segments(self) -> list[dict]:
        base_segments = [
            ("basic", "Basic", 0),
            ("plus", "Plus", 10),
            ("twin", "Plus", 10),
            ("top", None, 50),
        ]
        return [
            {
                "loyalty_segment_id": segment_id,
                "loyalty_segment_description": description,
                "unit_threshold": threshold,
                "_deleted": segment_id == "gone" or None,
            }
            for segment_id, description, threshold in [
                *base_segments,
                ("PLUS", "Open", None),
                ("gone", "Gone", 5),
            ]
        ]

    def account(self, account_id: int) -> dict:
        return self.loaded(account_id) | {
            "company_name": self.pick(["Alder", "ALDER ", "Birch", " "]),
            "email": self.maybe("buyer@example.com"),
            "region": self.pick(REGIONS),
            "customer_start_date": self.maybe(date(2020, 2, 29)),
        }

    def business_order(self, order_id: int) -> dict:
        return self.loaded(order_id) | {
            "order_user_id": self.maybe(self.skewed(15)),
            "amount": self.pick(
                [
                    Decimal(text)
                    for text in ("0", "-3.10", "12.34", "800", "9999999999999999.99")
                ]
            ),
            "status": self.pick(ORDER_STATUSES),
            "cancel_return_reason": self.pick(REASONS),
            "created_at": self.maybe(self.moment()),
        }

    def order_cost(self, order_id: int) -> dict:
        cost = self.pick(
            [Decimal(text) for text in ("0", "-1", "7.50", "12.34", "640")]
        )
        return self.loaded(order_id) | {"order_id": order_id, "cost_amount": cost}

    def text_order(self, order_id: int) -> dict:
        return self.business_order(order_id) | {
            "order_user_id": self.pick(
                ["7", " 007\t", "-3", "+4", "", "A7", "1.0", "9" * 20]
            ),
            "amount": self.pick(
                ["1.005", "-1.005", " 12 ", ".5", "5.", "", "$5", "1,50", "9" * 17]
            ),
            "created_at": self.time_text(self.moment()),
        }

    def ticket(self, ticket_id: int) -> dict:
        return self.loaded(ticket_id) | {
            "ticket_user_id": self.maybe(self.skewed(15)),
            "issue_type": self.pick(["billing", "Billing", "delivery"]),
            "status": self.pick(TICKET_STATUSES),
            "created_at": self.maybe(self.moment()),
        }
