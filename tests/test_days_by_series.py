"""Daily rows are partitioned by series in one shuffle, unless heavy duplication requires deduplicating first."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import day, write_table
from tidewatt.sources import inputs


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(2, 1), (500, 2)])
def test_deduplicates_before_repartitioning_only_when_heavily_duplicated(
    spark, tmp_path, monkeypatch, capsys, n_copies, n_shuffles
):
    days = [
        {"series_id": series, "obs_date": day(i), "wind": i or None}
        for series in range(300)
        for i in range(9)
    ]
    days.append({"series_id": 0, "obs_date": None, "wind": 1})
    write_table(
        tmp_path / "demand_history.parquet",
        "demand_history",
        days[1:] + days[-2:] * n_copies,
    )
    write_table(tmp_path / "demand_future.parquet", "demand_future", days[:1] * 2)
    monkeypatch.setattr(inputs, "PARTITION_DAYS", 200)

    source = inputs.Inputs(spark, str(tmp_path))
    partitioned_df = source.days_by_series("wind")
    partitioned_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == n_shuffles
    result = partitioned_df.select("*", spark_partition_id().alias("task")).collect()
    assert len(result) == len(days) and {row[:-1] for row in result} == set(
        source.days("wind").collect()
    )
    assert len({row.task for row in result}) > len(days) / 200
