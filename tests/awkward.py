"""Generate random marketplace tables that cover a wide range of edge cases.

Values are sampled from small pools, so ties, duplicates, orphan keys and nulls are all common.
All names, comments and malformed files are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from ordermart.column_types import INTEGER, MONEY, TEXT, TIME
from ordermart.sources import schemas
from tests.tables import Rows

STATES = ["AA", "AA", "AA", "BB", "bb", "CC", "NA", "", None]
CITIES = [
    "são tuz",
    "SÃO TUZ",
    "sao  tuz ",
    "d'abrel-tuz",
    "3o PLAVIM",
    "中a",
    "NA",
    "",
    " ",
    None,
]
STATUSES = ["delivered", "approved", "shipped", "canceled", "Canceled", "deleted", None]
AMOUNTS = [10, 10, 10, 19.9, 19.9, 0.01, 33.33, 250.5, 0, -5, None]
WORDS = [
    "bom",
    "BOM",
    "ótimo",
    "otimo",
    "ruim!",
    "a1b",
    "📦",
    "não\r\nveio",
    '"sim"',
    "lento,",
]
TRANSLATIONS = [
    ("a", "toys"),
    ("b", "Toys"),
    ("c", "007"),
    ("d", "x/y=z"),
    ("e", ""),
    ("", "misc"),
]
INVALID_TIMESTAMPS = [
    "soon",
    "2018-02-30",
    "2018-01-01 24:00",
    " 2018-01-01",
    "2018-01-01\n",
    "2018",
]

# Daylight saving time skips the first hour of this day in the test session's time zone.
DST_TRANSITION = datetime(2017, 10, 15)

CSV_VALUES = {
    TEXT: (
        [
            "x1",
            " pad ",
            '"a,""b""\r\nc\\"',
            "back\\",
            '"NA"',
            "é📦",
            "lone\rreturn",
            '""',
        ],
        [],
    ),
    INTEGER: (
        ["1", "+2", "-007", '"3"', "null", ""],
        ["1.0", " 1", "1" * 19, "٣", '"4\n"'],
    ),
    MONEY: (["1", "2.5", "-3.25", "N/A"], ["1.234", ".5", "1e3", "free"]),
    TIME: (
        ["2018-01-02", "2018-01-02T03:04", "2017-10-15 00:30:00.25", "nan"],
        INVALID_TIMESTAMPS[:4],
    ),
}
EXTRA_CSV_VALUES = [
    ["TRUE", "false", ""],
    ["1", "1.", ".5e-3"],
    ["1", "true"],
    ["NaN"],
    [".", "1"],
]


class _EdgeCaseGenerator(random.Random):
    def moment(self) -> datetime:
        days = self.choice([0, self.randrange(-200, 320), self.randrange(250, 320)])
        return DST_TRANSITION + timedelta(
            days=days, minutes=self.choice([0, 30, 30, 1439])
        )

    def time_text(self, timestamp: datetime, unreadable: bool) -> str | None:
        variants = [
            str(timestamp),
            timestamp.isoformat(),
            f"{timestamp}.5",
            str(timestamp)[:16],
            str(timestamp)[:10],
        ]
        if self.random() < 0.9:
            return self.choice(variants)
        return self.choice(
            [None, "", self.choice(INVALID_TIMESTAMPS) if unreadable else None]
        )

    def key(self, prefix: str, num_keys: int, nullable: bool = True) -> str | None:
        """Return a foreign key that is skewed toward one hot key and may be unmatched or null."""
        if nullable and self.random() < 0.05:
            return None
        return f"{prefix}{0 if self.random() < 0.08 else self.randrange(num_keys + 3)}"

    def order(self, order_id: str | None, unreadable: bool) -> tuple:
        purchased_at = self.moment()
        timestamps = [
            purchased_at + timedelta(hours=self.randrange(-20, max_hours))
            for max_hours in (30, 99, 400, 400)
        ]
        timestamp_strings = [
            self.time_text(timestamp, unreadable)
            for timestamp in (purchased_at, *timestamps)
        ]
        return (order_id, self.key("c", 150), self.choice(STATUSES), *timestamp_strings)

    def comment(self) -> str | None:
        return self.choice([None, " ".join(self.choices(WORDS, k=self.randrange(5)))])

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def update(self, update_id: int) -> tuple:
        changed_at = DST_TRANSITION + timedelta(
            hours=12 * self.randrange(-10, 10), minutes=30
        )
        published_at = changed_at + timedelta(hours=self.choice([0, 1, 24, 24.5, 200]))
        change_type = self.choice(["upsert"] * 8 + ["delete", "DELETE"])
        order_id = self.choice([self.key("o", 40), self.key("new", 40)])
        order = list(self.order(order_id, unreadable=True))
        order[2] = self.choice(["approved", order[2]])
        return (update_id, change_type, changed_at, published_at, *order)

    def csv_file(self, file_id: int) -> tuple:
        table_name = self.choice(
            ["order_items", "order_reviews"] * 2 + ["orders", "order_payments"]
        )
        include_invalid = self.random() < 0.3
        value_pools = {
            name: CSV_VALUES[data_type][0] * 3
            + CSV_VALUES[data_type][1] * include_invalid
            for name, data_type in schemas.EXPORTS[f"data_{table_name}"].columns.items()
            if self.random() < 0.98
        }
        value_pools[self.choice(["NA", '"x,y"', "ORDER_ID"])] = self.choice(
            EXTRA_CSV_VALUES
        )
        header = self.sample(list(value_pools), len(value_pools))
        records = [
            [self.choice(value_pools[name]) for name in header]
            for _ in range(self.randrange(5))
        ]
        lines = [",".join(header)] + [
            ",".join(
                self.choice([record] * 12 + [record[:2], record[:1], [], record + [""]])
            )
            for record in records
        ]
        newline = self.choice(["\n", "\r\n"])
        prefix = self.choice(["", "\ufeff", newline])
        suffix = self.choice(["", newline])
        text = prefix + newline.join(lines) + suffix
        text = self.choice([text] * 20 + ["", "\ufeff\r\n", f'{text}\n"open'])
        file_names = [f"shop_{table_name}_dataset.csv"] * 4 + [
            f"{table_name}.c.csvsv",
            f"{table_name}/notes.csv",
            table_name,
        ]
        return (
            file_id,
            file_id // 6,
            self.choice(["", "in/"]) + self.choice(file_names),
            text,
        )

    def some(self, values: list) -> list | None:
        return self.choice(
            [None, [], *(self.choices(values, k=size) for size in (1, 1, 2, 2, 3))]
        )

    def abroad_order(self, order_no: int, country: str) -> tuple:
        line_items = [
            (
                self.key("sku", 5),
                self.key("m", 3),
                self.choice(["toys", "007", "", None]),
                self.choice([1, 1, 2, 3, 0, -1, None]),
                self.choice([1, 1999, 0, None]),
                self.choice([250, None]),
            )
            for _ in range(4)
        ]
        timestamp_strings = [
            "03/04/2018 10:00",
            "15/10/2017 00:30",
            "10/15/2017 00:30",
            "3/4/2018 10:00",
            None,
        ]
        buyer = self.choice([None, *[(self.choice(CITIES), self.choice(STATES))] * 5])
        array_fields = (
            self.some([*line_items, None]),
            self.some([1, 500, None]),
            self.some([20, 90, None]),
        )
        return (order_no, country, self.choice(timestamp_strings), buyer, *array_fields)


def generate_edge_case_tables(
    seed: int = 1, include_invalid_timestamps: bool = True
) -> dict[str, Rows]:
    """Generate rows for all tables. Disable invalid timestamps to make the eight exports loadable."""
    rng = _EdgeCaseGenerator(seed)

    def random_timestamp_string() -> str | None:
        return rng.time_text(rng.moment(), include_invalid_timestamps)

    def random_location() -> tuple:
        return rng.choice([1000, 52000, None]), rng.choice(CITIES), rng.choice(STATES)

    def random_count() -> int | None:
        return rng.choice([1, 1, 2, 3, 40, 0, None])

    items = [
        (rng.key("o", 200, nullable=False), rng.randrange(1, 5), rng.key("p", 40))
        + (
            rng.key("s", 5),
            random_timestamp_string(),
            rng.choice(AMOUNTS),
            rng.choice(AMOUNTS),
        )
        for _ in range(600)
    ]
    payments = [
        (
            rng.key("o", 200),
            random_count(),
            rng.choice(["card", "Card", None]),
            random_count(),
            amount,
        )
        for amount in rng.choices(AMOUNTS, k=300)
    ]
    reviews = [
        (f"r{rng.randrange(900)}", rng.key("o", 200), rng.choice([1, 2, 3, 4, 5, None]))
        + (
            rng.comment(),
            rng.comment(),
            random_timestamp_string(),
            random_timestamp_string(),
        )
        for _ in range(300)
    ]
    holidays = {
        (date(2017, 6, 1) + timedelta(days=23 * rng.randrange(16)), name, state)
        for name in ("fair", "Feast", "édito")
        for state in (None, None, None, None, "AA", "AA", "BB", "", "ZZ")
    }
    categories = [*(name for name, _ in TRANSLATIONS), "a", "A", None]
    return {
        schemas.ORDERS: [
            rng.order(f"o{i}", include_invalid_timestamps) for i in range(200)
        ],
        schemas.ITEMS: rng.with_repeats(items),
        schemas.PAYMENTS: rng.with_repeats(payments),
        schemas.REVIEWS: rng.with_repeats(reviews),
        schemas.CUSTOMERS: [
            (f"c{i}", rng.key("u", 60), *random_location()) for i in range(150)
        ],
        schemas.SELLERS: [(f"s{i}", *random_location()) for i in range(5)],
        schemas.PRODUCTS: [
            (f"p{i}", rng.choice(categories), *(random_count() for _ in range(5)))
            for i in (*range(40), 98, 99)
        ],
        schemas.TRANSLATION: TRANSLATIONS,
        schemas.HOLIDAYS: sorted(holidays, key=repr),
        schemas.ORDER_UPDATES: rng.with_repeats([rng.update(i) for i in range(300)]),
        schemas.CSV_DROPS: [rng.csv_file(i) for i in range(120)],
        schemas.ABROAD_ORDERS: [
            rng.abroad_order(i, country) for i in range(40) for country in ("XA", "XB")
        ],
    }
