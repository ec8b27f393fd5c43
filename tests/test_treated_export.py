"""The treated table export is complete and sorted, and avoids unnecessary disk usage."""

import pandas as pd
import pytest

from tests.support import to_sorted_pandas
from tidewatt.operators.panel import sort_by_time
from tidewatt.plans.data.exports import treated_table_export
from tidewatt.sources.workspace import Workspace, materialize


@pytest.mark.parametrize(
    ("options", "pattern"), [({}, "*.csv.gz"), ({"gzip": False}, "*.csv")]
)
def test_each_series_is_fully_exported_to_single_file(
    spark, generated, tmp_path, options, pattern
):
    exported = to_sorted_pandas(
        treated_table_export(spark, generated, str(tmp_path), **options)
    )
    treated = to_sorted_pandas(Workspace(spark, str(tmp_path)).table("treated").read())
    pd.testing.assert_frame_equal(exported, treated, check_exact=True)

    file_pdfs = list(map(pd.read_csv, tmp_path.glob(f"treated_csv/v00001/{pattern}")))
    assert sum(map(len, file_pdfs)) == len(treated)
    assert (
        sum(pdf.series_id.nunique() for pdf in file_pdfs) == treated.series_id.nunique()
    )
    assert all(
        pdf.groupby("series_id").obs_date.is_monotonic_increasing.all()
        for pdf in file_pdfs
    )


@pytest.mark.parametrize(
    ("dealt_by", "n_shuffles"), [("series_id", 0), ("obs_date", 1)]
)
def test_materialized_panel_is_shuffled_only_if_series_spans_partitions(
    rows, capsys, dealt_by, n_shuffles
):
    sorted_df = sort_by_time(
        materialize(rows.select("series_id", "obs_date").repartition(3, dealt_by)),
        stored=True,
    )
    sorted_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == n_shuffles
    partitions = sorted_df.rdd.glom().collect()
    assert (
        all(partition == sorted(partition) for partition in partitions)
        and sum(map(len, partitions)) == 3000
    )
    assert (
        sum(len({row.series_id for row in partition}) for partition in partitions) == 7
    )
