"""Fixtures for the corpus tests."""

import re

import pytest
from pyspark.sql import DataFrame

from tidewatt.sources.tables import Table
from tidewatt.sources.workspace import Scratch


@pytest.fixture
def native(monkeypatch, capsys):
    """Fail any table write whose plan runs Python or a cross join. Return the check for use on final DataFrames."""

    def assert_native_plan(df: DataFrame) -> DataFrame:
        df.explain()
        assert not re.search(
            "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop",
            capsys.readouterr().out,
        )
        return df

    original_store = Scratch.store
    original_write = Table.write
    monkeypatch.setattr(
        Scratch, "store", lambda self, df: original_store(self, assert_native_plan(df))
    )
    monkeypatch.setattr(
        Table, "write", lambda self, df: original_write(self, assert_native_plan(df))
    )
    return assert_native_plan
