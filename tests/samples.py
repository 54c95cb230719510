"""Small test datasets. All names, IDs and corrupted values are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ingot.schemas import DATASETS, ORDER_FIELDS

ORDER_HEADER = ",".join(ORDER_FIELDS)
VALUE_MAPS = [
    ("Pune", "city", "Pune"),
    ("Poona", "city", "Pune"),
    ("Puri", "city", "Puri"),
    ("Navi Mumbai", "city", "Navi Mumbai"),
    ("Protein Bars", "division", "Nutrition"),
    ("Drinks", "division", "Hydration"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Value pools for each field type, as (typical values, edge cases).
_ORDER_IDS = (
    [f"A{number:011d}" for number in range(40)],
    [
        None,
        "",
        " A00000000001 ",
        "a00000000001",
        "A000000000013",
        "B000000000013",
        "A00000\t00001",
        "A00000000001\n",
        "Ä0000000000🏅",
        "A00000\u00a000001",
        'A"0000,00001',
    ],
)
_CUSTOMER_IDS = (
    [str(7_000_000_000 + number) for number in range(30)],
    [
        None,
        "",
        " 7000000001",
        "007000000002",
        "7000000003\t",
        "GUEST",
        "-5",
        "7.0",
        "9" * 18,
        "9" * 19,
        "７",
        "0",
    ],
)
_PRODUCT_IDS = (
    [str(10_000_000 + number) for number in range(16)],
    [
        None,
        "",
        "10000001 ",
        "\t10000002",
        "1000000",
        "100000001",
        "00000007",
        "ABCDEFGH",
        "10000003\n",
    ],
)
_UNKNOWN_PRODUCT_IDS = ["99999999", " 88888888"]
_QUANTITIES = (
    ["1", "2", "3.0", "5", "8.0", "13"],
    [
        None,
        "",
        " 4 ",
        "0",
        "-3",
        "-0.5",
        "2.99",
        "7.",
        ".5",
        "+1",
        "1e3",
        "9000",
        "999999999",
        "1000000000",
        "many",
    ],
)
_ORDER_DATES = (
    [
        "Monday, March 04, 2024",
        "2024/03/20",
        "15-04-2024",
        "03/04/2024",
        "2024-12-31",
        "01/13/2025",
        "May 05, 2025",
    ],
    [
        None,
        "",
        " 2024-02-29 ",
        "2023-02-29",
        "monday,MARCH 04, 2024",
        "March 4, 2024",
        "Mar 04, 2024",
        "04/04/2024",
        "Someday,\n2024-03-04",
        "31/04/2024",
        "2024-3-4",
        "0000-01-01",
        "1582-10-10",
        "2031-01-01",
        "2024-03-04T10:00",
    ],
)
_PRICE_MONTHS = (
    [
        "2024-01-01",
        "2024/03/01",
        "01/04/2024",
        "01-12-2024",
        "2025-01-01",
        "01/06/2025",
    ],
    [
        None,
        "",
        "2024 - 03 - 01",
        "2024-03-15",
        "2023-11-01",
        "2026-02-01",
        "13/13/2024",
        "March 2024",
    ],
)
_PRICES = (
    ["40", "55", "70"],
    [None, "", "-55", "5-5", " - 40 ", "0", "12.75", "Rs 40", "unknown", "1234567890"],
)
_SHOP_NAMES = (
    [
        "Fit Corner",
        "fit corner",
        "Fit Corners",
        "Fat Corner",
        "Peak Mart",
        "Run Hub",
        "Gym Stop",
    ],
    [
        None,
        "",
        " \t ",
        "  PEAK \t mart",
        "émile's ÉPICERIE",
        'The "Best", Ltd',
        "Run\u00a0Hub",
        "Two\nLines",
        "a-b c",
    ],
)
_CITIES = (
    ["Pune", "Poona", "Puri", None, None],
    ["", "pune", " Navi  Mumbai ", "Pure", "Pnue", "Atlantis", "Drinks"],
)
_PRODUCT_NAMES = (
    [
        "QuorvaBite protien bar (60g)",
        "NuvrekFuel lemon-LIME drink (500 ml)",
        "QuorvaBite oat bar",
    ],
    [
        None,
        "",
        "()",
        "(1kg)",
        "quorvabite mix (a) and (b) pack",
        "bar ) reversed (",
        " Gel\t( 30G ) ",
        "PROTIEN ((x))",
    ],
)
_CATEGORIES = (
    ["protien bars", "drinks", "Protein Bars"],
    [None, "", " DRINKS\t", "gift boxes", "pune"],
)


def code_of(product_id: str) -> str:
    return hashlib.sha256(product_id.encode()).hexdigest()


def write_parquet(path: Path, dataset: str, rows: Sequence[tuple]) -> None:
    columns = [column.split() for column in DATASETS[dataset].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_datasets(folder: Path, datasets: Mapping[str, Sequence[tuple]]) -> str:
    """Write a Parquet extract for every dataset. Omitted datasets are written with no rows."""
    for name in DATASETS:
        write_parquet(folder / f"{name}.parquet", name, datasets.get(name, []))
    return str(folder)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


_FILE_NAMES = [
    "day {}+%20[é].csv",
    "_{}.csv",
    ".{}.csv",
    "{} at 10:00.csv",
    "plain {}.csv.gz",
]


def _landing_texts(order_lines: Sequence[tuple]) -> list[str]:
    def to_csv(rows: Sequence[tuple], line_terminator: str = "\n") -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
        return buffer.getvalue()

    well_formed_csv = f"{ORDER_HEADER}\n{to_csv(order_lines[:40] + order_lines[:5])}"
    malformed_lines = [
        'A00000000001,"Monday, March',
        "a;b;c;d;e",
        "1,2,3,4,5,6",
        ",,,,",
        '1,2,3,4,"5,6',
        "\t",
        '"",b,c,d,e',
    ]
    return [
        well_formed_csv,
        well_formed_csv,
        f"\ufeff{ORDER_HEADER}\r\n" + to_csv(order_lines[30:70], "\r\n"),
        f"\n  \n{ORDER_HEADER}\n\n{to_csv(order_lines[70:])}{ORDER_HEADER}",
        "\n".join([ORDER_HEADER, *malformed_lines, *malformed_lines]),
        ORDER_HEADER,
        "",
        "",
        "\ufeff",
        " \n\r\n",
        f"{','.join(reversed(ORDER_FIELDS))}\n{to_csv(order_lines[:3])}",
        f"{ORDER_HEADER},note,note,\n{to_csv(order_lines[:3])}",
        f"{ORDER_HEADER},order_id\n",
        f"{ORDER_HEADER.replace('order_qty', 'Qty ')}\n{ORDER_HEADER}\n{to_csv(order_lines[:3])}",
    ]


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all datasets with low-cardinality keys to force collisions and about 20% edge-case values."""
    rng = random.Random(seed)

    def generate_rows(count: int, *value_pools: tuple[list, list]) -> list[tuple]:
        """Generate random rows, duplicate 10% of them, and repeat the first to make up about a third of the result."""
        rows = [
            tuple(rng.choice(pool[rng.random() < 0.2]) for pool in value_pools)
            for _ in range(count)
        ]
        return rows + rows[: count // 10] + rows[:1] * (count // 2)

    sold_product_ids = (_PRODUCT_IDS[0][:8], _PRODUCT_IDS[1] + _UNKNOWN_PRODUCT_IDS)
    order_value_pools = (
        _ORDER_IDS,
        _ORDER_DATES,
        _CUSTOMER_IDS,
        sold_product_ids,
        _QUANTITIES,
    )
    arrival_times = [
        datetime(2024, 3, 4, 22),
        datetime(2024, 3, 31, 23, 59, 59),
        datetime(2024, 4, 1),
        datetime(2025, 5, 6),
    ]
    file_metadata = [
        (f"depot {i % 5}.csv", 100 + i % 2, arrival_times[i % 4]) for i in range(8)
    ]

    product_codes = [
        "RAC-1",
        "RAC-2",
        "BAL-1",
        "BAL-2",
        "BAL-3",
        *map(code_of, _PRODUCT_IDS[0][:4]),
    ]
    customer_codes = [1, 2, 3, 4, *map(int, _CUSTOMER_IDS[0][:5]), 7_000_000_099]
    months = [
        date(2024, 3, 1),
        date(2024, 4, 1),
        date(2024, 12, 1),
        date(2025, 3, 1),
        date(2025, 10, 1),
    ]
    sold_product_codes = (product_codes, [None, "", "rac-1", "GONE"])
    integer_strings = (["1", "2", "30"], [None, "", " 3 ", "-4", "12.0", "x", "9" * 19])

    def choose_nullable(*values):
        return rng.choice([*values, *values, None])

    return {
        "raw_orders": [
            (*line, *rng.choice(file_metadata))
            for line in generate_rows(900, *order_value_pools)
        ],
        "raw_customers": generate_rows(70, _CUSTOMER_IDS, _SHOP_NAMES, _CITIES),
        "raw_products": generate_rows(60, _PRODUCT_NAMES, _PRODUCT_IDS, _CATEGORIES),
        "raw_prices": generate_rows(80, sold_product_ids, _PRICE_MONTHS, _PRICES),
        "landing_files": [
            (
                _FILE_NAMES[i % len(_FILE_NAMES)].format(i),
                datetime(2025, 12, 3 - i % 3, 20),
                text,
            )
            for i, text in enumerate(
                _landing_texts(generate_rows(100, *order_value_pools))
            )
        ],
        "raw_parent_facts": generate_rows(
            60,
            (
                ["2025-12-01", "2025-11-01"],
                [None, "", " 2025-12-15 ", "2025-02-30", "01/12/2025", "2025-12-1"],
            ),
            (product_codes, [None, "", " RAC-1", 'a,"b"', "two\nlines", "back\\slash"]),
            integer_strings,
            integer_strings,
            (["ledger.csv"], ["_late/ledger: 2.gz"]),
        ),
        "value_maps": VALUE_MAPS,
        "city_corrections": [
            (7_000_000_000 + i // 2, rng.choice(["Pune", "Puri"])) for i in range(25)
        ],
        "dim_customers": [
            (
                code,
                choose_nullable("Fit Corner-Pune"),
                choose_nullable("India", "Nepal"),
                choose_nullable("NuvrekFuel"),
                choose_nullable("Acquisition", "Retail"),
            )
            for code in customer_codes
        ],
        "dim_products": [
            (
                code,
                choose_nullable("Rackets", "Balls"),
                choose_nullable("Tennis", "Squash"),
                choose_nullable("Ace", "Pro"),
                choose_nullable("S"),
            )
            for code in product_codes
        ],
        "dim_gross_price": [
            (code, choose_nullable(0, 10, 10, 25), year)
            for code in [*product_codes[1:], "GONE"]
            for year in (2023, 2024, 2025)
        ],
        "fact_orders": generate_rows(
            400,
            (months, [None, date(2023, 12, 1), date(2024, 3, 15), date(2026, 1, 1)]),
            sold_product_codes,
            (customer_codes, [None, 0, -1]),
            ([1, 2, 3, 5], [None, 0, -4]),
        ),
    }
