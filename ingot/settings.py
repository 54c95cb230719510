"""Business rules applied by the pipelines. Every job takes a `Settings`; the defaults reflect the current rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    # Java regular expressions that must match the entire trimmed field.
    order_id_pattern: str = r"\S{12}"
    product_id_pattern: str = r"\d{8}"
    customer_id_pattern: str = r"\d{1,18}"
    order_qty_pattern: str = r"-?\d{1,9}(?:\.\d+)?"
    price_pattern: str = r"\d{1,9}(?:\.\d+)?"

    # Date formats are tried in order, so 03/04/2024 is parsed as day-first.
    order_date_formats: Sequence[str] = (
        "MMMM dd, yyyy",
        "yyyy/MM/dd",
        "dd-MM-yyyy",
        "dd/MM/yyyy",
        "yyyy-MM-dd",
        "MM/dd/yyyy",
    )
    price_date_formats: Sequence[str] = (
        "yyyy-MM-dd",
        "dd-MM-yyyy",
        "dd/MM/yyyy",
        "yyyy/MM/dd",
    )

    # Attributes assigned to every acquired customer in the parent company's customer dimension.
    market: str = "India"
    platform: str = "NuvrekFuel"
    channel: str = "Acquisition"

    # Literal replacements in product text. Brands are renamed before title-casing; typos are fixed after it.
    brand_renames: Mapping[str, str] = field(
        default_factory=lambda: {"QuorvaBite": "NuvrekFuel"}
    )
    typo_fixes: Mapping[str, str] = field(
        default_factory=lambda: {"Protien": "Protein"}
    )

    # Date range of the month dimension.
    first_month: date = date(2024, 1, 1)
    last_month: date = date(2025, 12, 1)

    # Name of the dashboard view in the catalog, optionally schema-qualified.
    dashboard_view: str = "gold.fact_orders_dashboarding"

    # Placeholder the exports use for a line break inside a value, since CSV files hold one record per line.
    export_line_break: str | None = None

    # Number of hash partitions in the streaming order tables. Must not change once they are written.
    order_buckets: int = 16

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON object of overrides for the defaults. Months use the yyyy-MM-dd format."""
        overrides = json.loads(text)
        for name in overrides.keys() & {"first_month", "last_month"}:
            overrides[name] = date.fromisoformat(overrides[name])
        return cls(**overrides)


DEFAULTS = Settings()
