"""Small synthetic CSV exports for two companies, and the expected results of loading them."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

from ingot import Warehouse
from ingot.plans.refresh import Sources
from ingot.schemas import TABLES
from tests.comparison import to_multiset
from tests.samples import ORDER_HEADER, VALUE_MAPS, code_of, write_datasets, write_lines

BAR = code_of("10000001")
DRINK = code_of("10000002")
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
DECEMBER = date(2025, 12, 1)

PARENT_DATASETS = {
    "value_maps": VALUE_MAPS,
    "city_corrections": [(72, "Puri")],
    "dim_customers": [
        (1, "Ace Sports", "Nepal", "Shop", "Retail"),
        (71, "Outdated", "India", None, "Acquisition"),
    ],
    "dim_products": [
        ("RAC-1", "Rackets", "Tennis", "Ace", "L"),
        (BAR, "Unsorted", None, "QuorvaBite Bar", None),
    ],
    "dim_gross_price": [("RAC-1", 900, 2024), ("RAC-1", 1000, 2025), (BAR, 1, 2024)],
    "fact_orders": [
        (MARCH, "RAC-1", 1, 2),
        (MARCH, "RAC-1", 1, 2),
        (APRIL, DRINK, 72, 4),
    ],
}
HISTORY_TOTALS = [(MARCH, BAR, 71, 25), (APRIL, DRINK, 72, 4), (None, BAR, 73, 1)]
LANDED_TOTALS = [(DECEMBER, BAR, 71, 7), (DECEMBER, BAR, 71, 6), (MARCH, BAR, 71, 2)]
COPIED_FACTS = [
    (DECEMBER, "RAC-1", 1, 3),
    (DECEMBER, "RAC-1", 1, 3),
    (None, "RAC-1", None, -1),
]


def write_landing_file(sources: Sources, filename: str, day: int, *lines: str) -> None:
    """Write a file to the landing directory with its modification time set to `day` in December 2025."""
    path = Path(sources.landing, filename)
    write_lines(path, *lines)
    arrival_time = datetime(2025, 12, day, 12, tzinfo=timezone.utc).timestamp()
    os.utime(path, (arrival_time, arrival_time))


def write_exports(root: Path) -> Sources:
    sources = Sources.under(str(root))
    write_lines(
        Path(sources.customers, "customers.csv"),
        "customer_id,customer_name,city",
        *["71, fit  CORNER ,Poona"] * 2,
        "72,Peak Mart,",
        '73,"Run, Jump",Atlantis',
        "X74,Gym Stop,Pune",
        "75,Cut off",
    )
    write_lines(
        Path(sources.products, "products.csv"),
        "product_name,product_id,category",
        "QuorvaBite protien bar (60g),10000001,protien bars",
        "NuvrekFuel LIME drink, 10000002 ,gift boxes",
        "Mystery,NONE,drinks",
    )
    price_header = "product_id,month,gross_price"
    write_lines(
        Path(sources.prices, "2024.csv"),
        price_header,
        "10000001,2024/11/01,40",
        "10000001,01-12-2024,-50",
    )
    write_lines(
        Path(sources.prices, "mixed.csv"),
        price_header,
        "10000002,01/11/2024,30",
        "10000001,2025-06-01,unknown",
        "99999999,2025-07-01,10",
        "10000001,2025-06-01,10,extra",
    )
    duplicate_line = 'A00000000001,"Monday, March 04, 2024",71,10000001,10.0'
    write_lines(
        Path(sources.order_history, "march.csv"),
        ORDER_HEADER,
        *[duplicate_line] * 2,
        "A00000000002,20/03/2024,071,10000001,5",
        "A000000000013,2024-03-21,71,10000001,100",
        "A00000000003,2024-03-22,GUEST,99999999,",
    )
    write_lines(
        Path(sources.order_history, "april.csv"),
        ORDER_HEADER,
        duplicate_line,
        "A00000000004,2024/04/02,72,10000002,4",
        "A00000000005,someday,73,10000001,1",
    )
    write_landing_file(
        sources,
        "north.csv",
        1,
        ORDER_HEADER,
        "A00000000006,2025-12-01,71,10000001,3",
        "A0000000;semicolons",
    )
    write_landing_file(
        sources,
        "south.csv",
        1,
        ORDER_HEADER,
        "A00000000007,2025-12-01,71,10000001,4",
        "short,,71,10000001,4",
    )
    late_lines = [
        "A00000000008,2025-12-02,71,10000001,6",
        "A00000000009,2024-03-30,71,10000001,2",
    ]
    write_landing_file(sources, "late.csv", 2, ORDER_HEADER, *late_lines)
    write_landing_file(
        sources,
        "drifted.csv",
        2,
        f"{ORDER_HEADER},note",
        "A00000000010,2025-12-02,71,10000001,50,rush",
    )
    write_lines(
        Path(sources.parent_facts, "ledger [1].csv"),
        "date,product_code,customer_code,sold_quantity",
        *["2025-12-01,RAC-1,1,3"] * 2,
        ",RAC-1,,-1",
        "2025-12-01,RAC-1,1,12.0",
    )
    return sources


def seed_from_parent(warehouse: Warehouse, data_dir: Path) -> Warehouse:
    return warehouse.adopt(write_datasets(data_dir, PARENT_DATASETS))


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Return the rows of every written table, excluding the non-deterministic `landed_at` column."""
    written_tables = [name for name in TABLES if warehouse.table(name).version]
    return {
        name: to_multiset(warehouse.read(name).drop("landed_at"))
        for name in written_tables
    }
