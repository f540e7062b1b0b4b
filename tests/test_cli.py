"""Tests for the CLI and the checks and reports it runs on a persisted warehouse."""

from __future__ import annotations

import pytest
from smeltery.cli import main
from smeltery.sources.feeds import FEEDS, SALES, SALES_CHANGES
from tests.support import record, write_tables


def test_end_to_end_from_csv_files_to_sql_results(spark, tmp_path, capsys, caplog):
    def run_cli(*args: str) -> str:
        assert main(["--prefix", "cli_", str(tmp_path / "warehouse"), *args]) == 0
        return capsys.readouterr().out

    for feed in FEEDS:
        (tmp_path / f"{feed.name}.csv").write_text("header\n")
    (tmp_path / "orders.csv").write_text(
        "header\nO1,P,1,20240105,0,0,,3,411\nO2,P,guest,0,0,0,5,1,5\n"
    )
    run_cli("build", str(tmp_path), "--crm-sales-details", str(tmp_path / "orders.csv"))
    assert "1233" in run_cli("sql", "SELECT sum(sales_amount) FROM cli_gold.fact_sales")
    assert f"silver_{SALES.name}" in run_cli("tables")
    assert "guest" in run_cli("show", f"quarantine.silver_{SALES.name}")

    assert main([str(tmp_path / "warehouse"), "load-silver", "--strict"]) == 1
    assert "crm_sales_details.sls_cust_id: bad_integer 'guest'" in caplog.messages

    correction = record(
        SALES_CHANGES,
        change_id=1,
        op="U",
        sls_order_nm="O1",
        sls_prd_key="P",
        sls_sales="987",
    )
    run_cli(
        "apply-changes",
        write_tables(tmp_path / "inbox", {SALES_CHANGES: [correction]}),
        "sales",
    )
    assert "987" in run_cli("check", "gold_audit")
