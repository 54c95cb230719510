"""Test the CLI end to end, invoking it as a scheduler would."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ingot.cli import main
from tests.comparison import to_multiset
from tests.exports import PARENT_DATASETS, write_exports
from tests.samples import write_datasets, write_lines


def test_commands_build_and_maintain_warehouse(spark, tmp_path, capsys):
    sources = write_exports(tmp_path)
    warehouse_path = str(tmp_path / "warehouse")
    write_lines(tmp_path / "wider.json", r'{"order_id_pattern": "\\S{12,13}"}')
    write_lines(tmp_path / "corrections.csv", "customer_id,city", "73,Pune")

    def run_cli(*args: str | Path) -> str:
        main([warehouse_path, *map(str, args)])
        return capsys.readouterr().out

    run_cli("adopt", write_datasets(tmp_path / "parent", PARENT_DATASETS))
    run_cli("refresh", tmp_path)
    assert "mismatch" in run_cli("drift")
    run_cli("archive", sources.processed, tmp_path / "archive")
    assert len(os.listdir(tmp_path / "archive")) == 4

    run_cli("import", "business.city_corrections", tmp_path / "corrections.csv")
    run_cli("load", "customers", sources.customers)
    assert "Run, Jump-Pune" in run_cli("show", "gold.dim_customers")
    assert "Gym Stop" in run_cli("sql", "SELECT customer_name FROM review.customers")

    assert "|127 " in run_cli("--settings", tmp_path / "wider.json", "replay")
    for command in (
        "restate",
        "consolidate",
        "months",
        "publish",
        "dashboard",
        "summarise",
    ):
        run_cli(command)
    assert "Gift Boxes" in run_cli("show", "review.missing_attributes")
    run_cli("report", "division_revenue", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report")).select(
        "division", "units", "revenue_inr"
    )
    assert to_multiset(report_df) == to_multiset(
        [("Rackets", 9, 9600), ("Nutrition", 141, 6350), (None, 4, 0)]
    )

    run_cli("changes")
    assert "A00000000009" in run_cli("show", "silver.order_changes")
    run_cli("withdraw", "late.csv")
    assert "A00000000009" not in run_cli("show", "silver.orders")


def test_stream_command_populates_table_from_extracts(spark, folders, tmp_path, capsys):
    main([str(tmp_path), "stream", "stream_division_revenue", folders["awkward"]])
    main([str(tmp_path), "show", "gold.live_division_revenue"])
    assert "Rackets" in capsys.readouterr().out


def test_unknown_report_exits_and_lists_valid_reports(capsys):
    with pytest.raises(SystemExit):
        main(["anywhere", "report", "nonsense"])
    assert "quarterly_sales_trend" in capsys.readouterr().err


def test_load_reports_missing_upstream_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="silver.products has not been loaded"):
        main([str(tmp_path), "load", "prices", "anywhere"])
