from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from smeltery.incremental import facts
from tests.support import settings


@pytest.fixture
def nothing_fits(spark):
    """Disable automatic broadcast joins. A filter built from a table's keys may still be broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        yield


@pytest.fixture
def plans(monkeypatch, capsys) -> Callable[[], str]:
    """Return a function that reads the query plans of all Parquet writes and ``explain`` calls since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


@pytest.fixture
def shuffles_of(nothing_fits, plans) -> Callable[[str], int]:
    """Return a function that counts shuffles in the captured plans that include a column with the given suffix."""
    return lambda suffix: len(re.findall(rf"\) Exchange\nInput .*{suffix}#", plans()))


@pytest.fixture
def joined_again(nothing_fits, monkeypatch) -> list[str | None]:
    """Record the order number of each line that an incremental fact refresh joins to the dimensions."""
    order_numbers = []
    original_monthly_facts = facts.monthly_facts

    def monthly_facts_spy(lines_df, *dimensions):
        order_numbers.extend(line.sls_order_nm for line in lines_df.collect())
        return original_monthly_facts(lines_df, *dimensions)

    monkeypatch.setattr(facts, "monthly_facts", monthly_facts_spy)
    return order_numbers
