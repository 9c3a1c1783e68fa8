"""Generate a small, seeded history of synthetic data with many edge cases and invalid rows.

IDs are drawn from small pools to produce collisions, duplicates and ties within and across batches.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from tillhouse.entities import ENTITIES, Entity
from tillhouse.sources.history import LANDING_LINES, ROLLBACK_REQUESTS

LOAD_DATES = [date(2025, 1, 1) + timedelta(days) for days in (0, 1, 31, 32, 63, 120)]
LANDING_DATES = [date(2025, 6, 1), date(2025, 6, 2)]
ROWS_PER_BATCH = {"sales_header": 90, "line_items": 250, "stores": 4}

NAMES = [
    None,
    "",
    " ",
    "anna-LENA",
    " Anna-Lena ",
    "o'kel\tvar",
    "ÉMILE",
    "中文",
    'a "b"',
]
MONEY = [None, *map(Decimal, ["0", "-2.5", "0.49", "19.99", "10", "10", "99999999.99"])]
NUMBERS = [None, 4.5, -2.5, "12.5", " 7 ", "ten", 999.4, 999.5, True]
DAYS = [
    None,
    "2025-01-01",
    "2025-01-20",
    "2025-03-05",
    "2025-02-30",
    "soon",
    "9999-12-31",
]
MALFORMED_LINES = [
    "",
    " \t",
    ",,,",
    "NULL",
    "x,y,z,1e99,?,,,,never,extra",
    '{"cut": ',
    "[]",
]


class MessyHistory:
    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def write(self, output_dir: Path) -> Path:
        """Write the nine history tables to ``output_dir`` as Parquet files."""
        for entity in ENTITIES:
            table = arrow_table(entity.bronze_schema, self._bronze(entity))
            pq.write_table(
                table, output_dir / f"bronze_{entity.name}.parquet", row_group_size=200
            )
        lines = arrow_table(
            LANDING_LINES, [row for e in ENTITIES for row in self._landed(e)]
        )
        pq.write_table(lines, output_dir / "landing_lines.parquet")
        files = [
            _source_file_path(e, self.chance.choice(LOAD_DATES), 1)
            for e in ENTITIES * 2
        ]
        requests = arrow_table(ROLLBACK_REQUESTS, zip([*files, "unknown", "unknown"]))
        pq.write_table(requests, output_dir / "rollback_requests.parquet")
        return output_dir

    def _bronze(self, entity: Entity) -> list[dict]:
        rows = [
            self._record(entity, load_date)
            | {
                "source_file": _source_file_path(
                    entity, load_date, self.chance.randrange(2)
                ),
                "load_date": load_date,
            }
            for load_date in self.chance.sample(LOAD_DATES, len(LOAD_DATES) - 1)
            for _ in range(ROWS_PER_BATCH.get(entity.name, 18))
        ]
        return rows + self.chance.choices(rows, k=len(rows) // 10)

    def _landed(self, entity: Entity) -> list[tuple]:
        rows = []
        for load_date, suffix in zip(LANDING_DATES * 2, ["", "", ".bak"]):
            records = (self._record(entity, load_date).values() for _ in range(12))
            lines = [
                ",".join("" if v is None else str(v) for v in values)
                for values in records
            ]
            lines += MALFORMED_LINES
            self.chance.shuffle(lines)
            lines.insert(self.chance.randrange(2), ",".join(entity.delivered.names))
            path = _source_file_path(entity, load_date, 0) + suffix
            rows += [
                (path, line_no, line, load_date)
                for line_no, line in enumerate(lines, 1)
            ]
        return rows

    def _record(self, entity: Entity, load_date: date) -> dict:
        if not entity.is_document:
            return {
                name: self._value(name, load_date) for name in entity.delivered.names
            }
        fields = [
            name
            for name in (*entity.cleaned.names, "EXTRA")
            if self.chance.random() < 0.85
        ]
        document = json.dumps({name: self._value(name, load_date) for name in fields})
        return {
            "raw": self.chance.choice(
                [document] * 12 + [None, f"[{document}]", document[:-1]]
            )
        }

    def _value(self, column: str, load_date: date) -> object:
        choice = self.chance.choice
        randrange = self.chance.randrange

        def random_id(prefix: str, pool_size: int) -> str | None:
            n = randrange(pool_size)
            return choice(
                [f"{prefix}-{n:06d}"] * 9
                + [f"{prefix}{n}"] * 3
                + [f"{n:06d}7", "X", None]
            )

        def random_timestamp() -> datetime | None:
            recent_ts = datetime.combine(load_date, time(23, 30)) - timedelta(
                randrange(-1, 45)
            )
            return choice(
                [recent_ts] * 9 + [None, datetime(1970, 1, 1), datetime(2035, 1, 1)]
            )

        generators: dict[str, Callable[[], object]] = {
            "customer_id": lambda: random_id("C", 25),
            "product_id": lambda: random_id("P", 7),
            "store_id": lambda: choice(
                [f"S{randrange(5)}", f"ST-000{randrange(5)}", random_id("S", 5)]
            ),
            "transaction_id": lambda: choice(
                [f"T{randrange(120)}"] * 9 + ["T0", "t0", "", None]
            ),
            "line_item_id": lambda: choice(
                [randrange(900)] * 20 + [-(2**63), 2**63 - 1, None]
            ),
            "promotion_id": lambda: choice(
                [f"PR{randrange(20)}"] * 3 + [randrange(3), None]
            ),
            "rule_id": lambda: choice([f"R{randrange(9)}"] * 3 + [randrange(3), None]),
            "email": lambda: choice(
                [f"U{randrange(150)}@shop.example ", "n/a", "n/a", "", None]
            ),
            "phone": lambda: choice(
                [f"555-{randrange(200):04d}", "555", "000 00", None]
            ),
            "quantity": lambda: choice([1, 1, 1, 2, 0, -1, 10**12, None]),
            "benefits": lambda: choice(
                [None, "text", ["b", "a"], {"z": 1, "a": [None]}]
            ),
            **dict.fromkeys(
                ["loyalty_tier", "tier"], lambda: choice(["gold", " GOLD", "", None])
            ),
            **dict.fromkeys(["created_at", "transaction_timestamp"], random_timestamp),
            **dict.fromkeys(["price", "total_amount"], lambda: choice(MONEY)),
            **dict.fromkeys(
                ["discount_percent", "points_per_100"], lambda: choice(NUMBERS)
            ),
            **dict.fromkeys(["start_date", "end_date"], lambda: choice(DAYS)),
        }
        return generators.get(column, lambda: choice(NAMES))()


def _source_file_path(entity: Entity, load_date: date, part_no: int) -> str:
    return f"{entity.folder}/{load_date}/part {part_no}{entity.file_ending}"
