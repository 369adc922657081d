"""Randomly generated, fully synthetic source tables that are far dirtier than production data.

The tables include nulls in nullable columns, negative and zero amounts, names that collide after
cleaning or match the reports' own labels, order lines in which any column can change between
loads, and timestamps on and around every boundary. They also include skew (a SKU with a third of
the lines, a line with hundreds of duplicates, two very large orders), a long referral chain, and
deliberately malformed export lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from stallwise.settings import DEAL_WEIGHTS
from stallwise.sources.schemas import DISCOUNT_COLUMNS
from tests.tables import product, views

AS_OF = datetime(2024, 3, 15)
TICK = timedelta(microseconds=1)

SKUS = ["", " S1", "S(1)", "s1", "Ｓ", "𝐒", *[f"S{number}" for number in range(1, 35)]]
CAT1 = [
    "Home",
    " Home",
    "Ho,me",
    "Kids' (New)",
    "Motors",
    " Motors",
    "Test Shelf",
    "None",
    "",
]
CAT2 = ["Light", "(Light)", "Care", "None", "𝐀", "Ａ"]
CAT3 = ["Lamps", "Bags", "Packaging Material", " Packaging Material", "\tBags", ""]
NAMES = [
    '5" Lamp, Red',
    "Two\nLines\r\n",
    "",
    "\\",
    " ( 'Mug ",
    " Mug（x）’",
    "#1",
    '"',
]
SELLERS = ["None", "", "Shop, Ltd", *[f"Shop {number}" for number in range(6)]]
VOUCHERS = [None, None, None, "", "SAVE", "SAVE", "SAVE (1)", "ref1", " REF1", "PREFER"]
_NON_NULL_COLUMNS = {
    "line_id",
    "order_id",
    "sku",
    "order_create_date",
    "campaign_id",
    "ds",
}


class _MessyDataGenerator(random.Random):
    def with_nulls(self, row: dict) -> dict:
        null_columns = {
            name
            for name in row
            if name not in _NON_NULL_COLUMNS and self.random() < 0.04
        }
        return row | dict.fromkeys(null_columns)

    def sku(self) -> str:
        return "S1" if self.random() < 0.33 else self.choice(SKUS)

    def moment(self, max_days_back: int) -> datetime:
        boundary_days = [
            days
            for days in (-1, 0, 0, 0, 1, 5, 29, 60, 61, 120)
            if days <= max_days_back
        ]
        days_back = self.choice(
            [self.choice(boundary_days), self.randint(0, max_days_back)]
        )
        random_time = timedelta(microseconds=self.randrange(86_400 * 10**6))
        half_hour = timedelta(minutes=30 * self.randrange(8))
        return (
            AS_OF
            - timedelta(days_back)
            + self.choice([half_hour, half_hour - TICK, random_time])
        )

    def order_line(self, line_id: int, max_days_back: int) -> dict:
        sku = self.sku()
        product_rng = self if self.random() < 0.1 else random.Random(sku)
        unit_price = (
            Decimal(self.choice([1000, 1000, 1005, 2500, 1999, 100, 0, -1000])) / 100
        )
        discounts = {
            column: self.choice([0, 0, 0, 0, 1, 2, -1]) for column in DISCOUNT_COLUMNS
        }
        scaled_price = round(unit_price * self.randint(-1, 10) / 10, 2)
        paid_price = self.choice([unit_price - sum(discounts.values()), scaled_price])
        ordered_at = self.moment(max_days_back)
        buyer_id = self.randrange(120)
        referral_code = f"REF{(buyer_id * 37 % 120 + self.randrange(2)) // 2}"
        return self.with_nulls(
            {
                "line_id": line_id,
                "order_id": self.choice([line_id // 3] * 9 + [-1 - line_id % 2]),
                "buyer_id": buyer_id,
                "sku": sku,
                "product_id": product_rng.choice(["007", "0", "1e3"]),
                "product_name": product_rng.choice(NAMES),
                "business_type": product_rng.choice(
                    ["Retail", "Marketplace", "Cross Border"]
                ),
                "seller_name": product_rng.choice(SELLERS),
                "cat1": product_rng.choice(CAT1),
                "cat2": product_rng.choice(CAT2),
                "cat3": product_rng.choice(CAT3),
                "cat4": product_rng.choice(["Desk", None]),
                "order_create_date": ordered_at,
                "fulfillment_create_date": ordered_at
                + timedelta(self.choice([0, 0, 1, -1])),
                "unit_price": unit_price,
                "paid_price": paid_price,
                "list_price": self.choice([25, 25, 20]),
                "promotion_amount": self.choice([0, 5]),
                **discounts,
                "voucher_code": self.choice([*VOUCHERS, referral_code, referral_code]),
                "payment_method": self.choice(["Card", "Cash"]),
                "gmv": unit_price,
                "nmv": self.choice([paid_price, paid_price, 0, -paid_price]),
                "exchange_rate": self.choice(
                    ["7.7671", "8.1995", "0.5", "0.5", "1", "0", "-1"]
                ),
                "net_order": self.choice(["1", "0.5", "0.3333", "0"]),
                "net_item": self.choice([1, 1, 1, 1, 1, 0, -1, "2.5"]),
                "is_fulfilled": self.choice([1] * 8 + [0, 2]),
                "b2b": self.choice([0] * 10 + [1, -1]),
            }
        )

    def changed(self, row: dict) -> dict:
        new_row = self.order_line(row["line_id"], 3)
        changed_columns = self.sample(list(new_row), self.choice([0, 2, 9]))
        return row | {name: new_row[name] for name in changed_columns}

    def snapshots(self) -> list[dict]:
        lines = [
            self.order_line(line_id, 170 if line_id % 2 else 60)
            for line_id in range(1500)
        ]
        rows = []
        for ds in ("20240312", "20240313", "20240314", "20240315"):
            lines = [self.changed(row) if self.random() < 0.1 else row for row in lines]
            copy_counts = [self.choice([0, *[1] * 12, 2, 3]) for _ in lines]
            copy_counts[self.randrange(len(lines))] = 300
            rows += [
                row | {"ds": ds}
                for row, count in zip(lines, copy_counts)
                for _ in range(count)
            ]
        return rows

    def loads(self, snapshots: list[dict]) -> list[dict]:
        existing_lines = {
            row["line_id"]: row for row in snapshots if row["line_id"] % 4 == 0
        }
        rows = []
        for row in [
            *existing_lines.values(),
            *[self.order_line(2000 + n, 2) for n in range(500)],
        ]:
            order_hour = row["order_create_date"].replace(
                minute=0, second=0, microsecond=0
            )
            for delay in sorted(
                self.sample([0, 1, 2, 6, 30, 48, 49, 200], self.randint(1, 4))
            ):
                loaded_row = row | {"loaded_at": order_hour + timedelta(hours=delay)}
                rows += [loaded_row] * self.choice([1, 1, 1, 2])
                row = self.changed(row)
        return rows + [rows[-1]] * 300

    def traffic(self) -> dict:
        day = AS_OF - timedelta(self.randint(-1, 18))
        row = {
            "sku": self.choice([self.sku()] * 20 + [None, "unsold", "unknown"]),
            "page_views": self.choice([0, 1, 5, 40, -2]),
            "ds": self.choice([f"{day:%Y%m%d}"] * 30 + ["20240230", "late"]),
        }
        return self.with_nulls(row)

    def product(self) -> dict:
        row = {
            "sku": self.choice([*SKUS, "unsold", "unsold", "unseen"]),
            "product_name": self.choice([*NAMES, "Mug ", "(Mug) "]),
            "cat1": self.choice(CAT1),
            "is_visible": self.choice([1] * 9 + [0]),
            "is_purchasable": self.choice([1] * 9 + [2]),
            "stock_available": self.choice([-1, 0, 1, 2, 5, 30, 30, 1000]),
            "updated_at": AS_OF - timedelta(self.choice([0, 7, 14, 14, 15, 15, 40])),
        }
        return self.with_nulls(row)

    def campaign_entry(self) -> dict:
        start = self.moment(40)
        end = self.choice([self.moment(5), start + timedelta(self.randint(0, 30))])
        row = {
            "sku": self.sku(),
            "campaign_id": self.randrange(8),
            "campaign_name": self.choice(
                ["Spring", "Spring", " Spring", "NOT IN BOWL"]
            ),
            "promo_price_minor": self.choice([1000, 1000, 1005, 5, 0, -250]),
            "master_campaign_id": self.choice([10215, 9]),
            "sku_status": self.choice([2, 2, 2, 1]),
            "starts_at": start,
            "ends_at": self.choice([end] * 20 + [datetime(2999, 12, 31)]),
        }
        return self.with_nulls(row)

    def export_line(self) -> str | None:
        field_options = [
            ("17", ['"17"', "0" * 18, "1" * 19, "-1", "١٧", "17\n", " 17", ""]),
            ("S1", ['""', "", " ", '"S,1"']),
            ("007", ["", "\\"]),
            (
                "Lamp",
                ['"5"" Lamp, Red"', '""""', '5" Lamp', '"open', '"a"b', "a,b", "😀\r"],
            ),
            (
                "2024-03-10 02:30:00",
                [
                    "2023-02-29 00:00:00",
                    "2024-03-15 24:00:00",
                    "2024-03-15 23:59:60",
                    "",
                ]
                + ["2024-3-15 01:00:00", "2024-03-15T01:00:00", "0000-01-01 00:00:00"]
                + [
                    "0001-01-01 00:00:00",
                    "1582-10-10 00:00:00",
                    '"2024-02-29 23:59:59"',
                ],
            ),
            (
                "12.5",
                ["", "-0.01", "9" * 16 + ".99", "9" * 17, "1.", ".5", "1.234", "N/A"],
            ),
            ("3", ['"1,299.00"', "+1", "1e3", '""']),
            ("", ["REF1", '"A""B"']),
            ("1", ["0", "", "yes", "01", "1\n", "1,"]),
        ]
        fields = [
            self.choice(edge_cases) if self.random() < 0.2 else default
            for default, edge_cases in field_options
        ]
        text = ",".join(fields)
        return self.choice([text] * 15 + [None, "", text[: self.randrange(len(text))]])

    def target(self) -> dict:
        kind = self.choice(["cat1", "cat1", "business_type"])
        names = (
            [*CAT1, "Unsold"] if kind == "cat1" else ["Retail", "Marketplace", "None"]
        )
        months = ["2024-04-01"] * 4 + [
            "2024-03-01",
            "2024-03-02",
            "2023-11-01",
            "2023-10-01",
        ]
        row = {
            "target_month": self.choice(months),
            "target_kind": kind,
            "target_name": self.choice(names),
            "gmv_target": self.choice(["0", "-5", "0.07", "1000.01", "987654321.99"]),
        }
        return self.with_nulls(row)

    def reviews(self) -> list[dict]:
        """Generate up to three distinct reviews per order line, each duplicated.

        Some reference unknown line IDs or have a null or invalid ``is_abuse`` label.
        """
        return [
            {
                "line_id": line_id,
                "reviewed_at": AS_OF - timedelta(hours=hours),
                "is_abuse": self.choice([0, 0, 1, 1, None, 2]),
                "review_reason": self.choice(["appeal", None]),
            }
            for line_id in self.sample(range(2600), 1500)
            for hours in self.sample(range(100), self.randint(1, 3))
        ] * 2

    def stock_levels(self) -> list[dict]:
        partition_dates = [
            f"{AS_OF - timedelta(days):%Y%m%d}" for days in range(-1, 70)
        ]
        return [
            {"sku": sku, "opening_stock": self.choice([0, 0, -1, 1, 7, None]), "ds": ds}
            for sku in [*SKUS, "unsold"]
            for ds in self.sample(
                [*partition_dates, "20240230", "late", ""], self.choice([1, 5, 70])
            )
        ] * 2


def _score_weights() -> list[dict]:
    default_weights = list(DEAL_WEIGHTS.items())
    profiles = {
        "standard": default_weights,
        "contrarian": list(
            (dict.fromkeys(DEAL_WEIGHTS, 0) | {"cr": 2, "nmv": -1}).items()
        ),
        "short": default_weights[1:],
        "repeated": [*default_weights, ("cr", 0)],
        "misspelt": [("Orders", 0.25), *default_weights[1:]],
        "nameless": [*default_weights, (None, 0)],
        "blank": list((DEAL_WEIGHTS | {"orders": None, "nmv": 0.5}).items()),
        "heavy": list((DEAL_WEIGHTS | {"orders": 0.2501}).items()),
    }
    return [
        {"profile_name": profile, "metric_name": metric, "weight": weight}
        for profile, weights in profiles.items()
        for metric, weight in weights
    ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    snapshots = generator.snapshots()
    return {
        "trade_daily": snapshots,
        "trade_hourly": generator.loads(snapshots),
        "sku_traffic_daily": [generator.traffic() for _ in range(500)]
        + [views("unsold")],
        "sku_dim": [generator.product() for _ in range(130)] + [product("unsold")],
        "campaign_sku_dim": [generator.campaign_entry() for _ in range(150)] * 2,
        "trade_export": [
            {
                "file_name": file_name,
                "line_no": line_no,
                "raw_line": generator.export_line(),
            }
            for file_name in ("", "a/b=c.csv")
            for line_no in range(1, 400)
        ],
        "gmv_targets": [generator.target() for _ in range(50)],
        "score_weights": _score_weights(),
        "discount_reviews": generator.reviews(),
        "sku_stock_daily": generator.stock_levels(),
    }
