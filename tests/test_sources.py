"""Test input validation, table storage, exports and merges."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests import synthetic
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    run_named_statement,
    create_df,
    write_table,
)
from tidewatt.__main__ import main
from tidewatt.plans.data import exports, imports, ingestion
from tidewatt.plans.data.imports import prepare_csv_files
from tidewatt.plans.ensemble.blends import align_forecasts
from tidewatt.plans.features.treated import get_or_build_treated_table
from tidewatt.sources.inputs import InputError, Inputs
from tidewatt.sources.workspace import Scratch, Workspace, get_shared_folder


def test_rejects_inputs_with_wrong_types_or_missing_columns(spark, tmp_path):
    pd.DataFrame({"series_id": ["a"], "obs_date": [date(2020, 1, 1)]}).to_parquet(
        tmp_path / "preds_additive.parquet"
    )
    with pytest.raises(
        InputError,
        match="series_id should be bigint but is string; .*additive .* is absent",
    ):
        Inputs(spark, str(tmp_path)).check("preds_additive")


def test_rejects_inputs_with_null_keys(spark, tmp_path):
    write_table(
        tmp_path / "preds_additive.parquet", "preds_additive", [{"series_id": 1}]
    )
    with pytest.raises(InputError, match="^preds_additive.obs_date has nulls$"):
        Inputs(spark, str(tmp_path)).check("preds_additive")


def test_cluster_requires_checkpoint_dir(spark):
    assert Workspace(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_table_and_retry_replaces_it(spark, tmp_path):
    table = Workspace(spark, str(tmp_path)).table("numbers")
    assert not table.exists()
    first_version = table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            )
        )
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert (table.read().count(), first_version.count()) == (5, 3)
    assert (
        table.superseded()[0].endswith("v00001")
        and table.current() not in table.superseded()
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "year int, name string, value int"
    table = Workspace(spark, str(tmp_path)).partitioned("values", "year", schema)
    assert table.read().count() == 0
    table.write(
        create_df(spark, [(2020, "a", 1), (2021, "b", 1), (2021, "c", 1)], schema)
    )
    updates_df = create_df(spark, [(2021, "b", 5), (2022, "d", 5)], schema)
    table.merge(
        updates_df,
        ["name"],
        lambda df: df.groupBy("year", "name").agg(F.max("value").alias("value")),
    )
    assert sorted(table.read().collect()) == [
        (2020, "a", 1),
        (2021, "b", 5),
        (2021, "c", 1),
        (2022, "d", 5),
    ]
    assert sorted(
        path.name for path in (tmp_path / "values" / "v00002").glob("part=*")
    ) == ["part=2021", "part=2022"]
    assert table.superseded() == []
    table.write(create_df(spark, [(2020, "a", 2)], schema))
    assert [Path(folder).name for folder in table.superseded()] == ["v00001"]


@pytest.mark.parametrize(
    "job", [ingestion.merge_daily_files, ingestion.forecast_store_upsert]
)
def test_incremental_merge_is_idempotent_and_matches_full_load(
    spark, generated, tmp_path, job
):
    tables = synthetic.tables()
    files = tables["inbox_files"]
    for batch_no, batch in enumerate(
        (files[files.file_id % 2 == 1], files[~files.file_id.isin([3, 9, 11])])
    ):
        folder = synthetic.write_inputs(
            tmp_path / f"in-{batch_no}", tables | {"inbox_files": batch}
        )
        merged_df = job(spark, folder, str(tmp_path / "out"))
    assert_same_table(merged_df.toArrow(), run_named_statement(generated, job.__name__))


def test_daily_lines_are_parsed_or_quarantined_with_reason(spark, generated, tmp_path):
    valid = to_sorted_pandas(
        ingestion.ingest_daily_files(spark, generated, str(tmp_path)),
        ["file_id", "line_no"],
    )
    assert valid.query("file_id > 1")[
        ["file_id", "line_no", "net_demand", "bh"]
    ].fillna(-1).values.tolist() == [
        [2, 1, 700, 1],
        [2, 2, -1, -1],
        [3, 1, 5, -1],
        [3, 2, 0.5, -1],
        [4, 5, -1, -1],
    ]
    invalid = to_sorted_pandas(
        Workspace(spark, str(tmp_path)).table("daily_quarantine").read(),
        ["file_id", "line_no"],
    )
    assert dict(zip(invalid.line_text, invalid.reason, strict=True)) == {
        "2019-02-30,1": "invalid date",
        "2019-12-22": "wrong number of fields",
        "2019-12-23,x": "invalid number",
        "2020.0,2020-01-01": "invalid number",
        "9999999999,2020-01-02": "invalid number",
        "2020,2020-1-3": "invalid date",
        "2020,": "invalid date",
        "2019-12-20,1,2": "header names collide",
        "1": "invalid date",
    }


def test_submission_export_writes_each_series_contiguously_in_line_order(
    spark, generated, tmp_path
):
    exports.submission_export(spark, generated, str(tmp_path))
    result = exports.submission_export(spark, generated, str(tmp_path)).toPandas()
    paths = list((tmp_path / "submission_csv" / "v00002").glob("*.csv"))
    assert all(
        text.startswith("series_id,Id,Net_demand\n") and '"' not in text
        for text in map(Path.read_text, paths)
    )
    exported = pd.concat(map(pd.read_csv, paths), ignore_index=True)
    assert (
        len(exported) == len(result) == len(synthetic.tables()["submission_template"])
    )
    assert (exported.series_id.diff() != 0).sum() == exported.series_id.nunique()
    assert exported.groupby("series_id").Id.is_monotonic_increasing.all()
    gaps = Workspace(spark, str(tmp_path)).table("submission_gaps").read().toPandas()
    assert gaps.n_unfilled.sum() == result.net_demand.isna().sum() > 0


def test_alignment_report_accounts_for_every_forecast_day(spark, generated, tmp_path):
    n_aligned = align_forecasts(spark, generated, str(tmp_path)).count()
    report = (
        Workspace(spark, str(tmp_path))
        .table("alignment_report")
        .read()
        .toPandas()
        .set_index("model_name")
    )
    assert report.n_days["additive"] == len(
        synthetic.tables()["preds_additive"].drop_duplicates()
    )
    assert len(report) == 4 and (report.n_days - report.n_dropped == n_aligned).all()


def test_single_series_csv_import_produces_treated_features(spark, generated, tmp_path):
    tables, files = synthetic.tables(), {}
    headers = {
        "obs_date": "Date",
        "temp_k": "Temp",
        "load_1": "Load.1",
        "line_no": "Id",
        "usage_set": "Usage",
    }
    for name in ("demand_history", "demand_future", "policy_indices"):
        pdf = tables[name].drop_duplicates()
        if "series_id" in pdf:
            pdf = pdf[pdf.series_id == synthetic.STEADY].drop(
                columns=["series_id", "area_id"]
            )
        files[name] = str(tmp_path / f"{name}.csv")
        pdf.convert_dtypes().rename(columns=headers).to_csv(
            files[name], index=False, na_rep="NA"
        )

    treated = to_sorted_pandas(
        prepare_csv_files(spark, *files.values(), str(tmp_path / "out"))
    )
    expected = (
        run_named_statement(generated, "prepare_features")
        .to_pandas()
        .query(f"series_id == {synthetic.STEADY}")
    )
    expected = expected.assign(series_id=1)
    pd.testing.assert_frame_equal(
        treated, expected.sort_values("obs_date", ignore_index=True), check_dtype=False
    )

    workspace = Workspace(spark, str(tmp_path / "out"))
    scaling = (
        workspace.table("feature_scaling").read().toPandas().set_index("feature_name")
    )
    history = pd.read_csv(files["demand_history"])
    assert scaling.center["load_7"] == pytest.approx(history["Load.1"].mean())
    assert scaling.spread["temp_k"] == pytest.approx(history.Temp.std())
    missing = (
        workspace.table("missing_values")
        .read()
        .toPandas()
        .set_index(["is_future", "column_name"])
    )
    assert missing.null_share[True, "net_demand"] == 1


def test_csv_import_handles_split_reordered_malformed_and_replaced_files(
    spark, generated, tmp_path, capsys
):
    tables = synthetic.tables()
    paths = [
        tmp_path / name
        for name in ("demand_history", "demand_future", "policy_indices")
    ]
    for path in paths:
        path.mkdir()
        pdf = tables[path.name].convert_dtypes().rename(columns={"obs_date": "Date"})
        pdf[::2].to_csv(
            path / "a.csv",
            index=False,
            na_rep="NA",
            encoding="utf-8-sig",
            lineterminator="\r\n",
        )
        pdf.iloc[1::2, ::-1].rename(columns=str.upper).to_csv(
            path / "b.csv", index=False, quoting=1
        )
    # Deliberately malformed lines, mapped to their expected quarantine reasons.
    reasons = {
        "1,2020-02-30,1": "invalid date",
        "1.5,2020-01-01,1": "invalid number",
        "NA,2020-01-01,1": "missing id",
    }
    (paths[0] / "c.csv").write_text(
        "\n".join(["", "series_id,Date,Temp", *reasons, "", "1,2"])
    )
    workspace = Workspace(spark, str(tmp_path / "out"))

    treated = prepare_csv_files(spark, *map(str, paths), workspace.folder)
    assert_same_table(
        treated.toArrow(), run_named_statement(generated, "prepare_features")
    )
    invalid = (
        workspace.table("csv_quarantine")
        .read()
        .where(col("file").endswith("c.csv"))
        .drop("file")
    )
    assert dict(invalid.collect()) == reasons | {"1,2": "wrong number of fields"}

    (paths[0] / "c.csv").write_text(
        f"series_id,Date,toy,Year,Month,WeekDays\n{2**63 - 1},2020-01-01,0,2020,1,2"
    )
    imports.main([*map(str, paths), workspace.folder])
    reimported = workspace.table("treated").read()
    assert (
        reimported.count() == treated.count() + 1
        and workspace.table("csv_quarantine").read().isEmpty()
    )
    history_df = Inputs(spark, capsys.readouterr().out.strip()).raw("demand_history")
    assert history_df.agg(F.max("series_id")).first()[0] == 2**63 - 1


def test_stage_is_rebuilt_only_when_inputs_or_dates_change(spark, tmp_path):
    tables = synthetic.tables()
    workspace = Workspace(spark, str(tmp_path / "out"))
    inputs = Inputs(spark, synthetic.write_inputs(tmp_path / "in", tables))

    def count_rows_and_versions() -> tuple[int, int]:
        return get_or_build_treated_table(inputs, workspace).count(), len(
            workspace.table("treated").finished()
        )

    n_rows, _ = count_rows_and_versions()
    assert count_rows_and_versions() == (n_rows, 1)
    synthetic.write_inputs(
        tmp_path / "in",
        {"demand_history": tables["demand_history"].drop_duplicates()[5:]},
    )
    assert count_rows_and_versions() == (n_rows - 5, 2)
    spark.conf.set("spark.tidewatt.historyEnd", "2022-01-01")
    try:
        assert count_rows_and_versions() == (n_rows - 5, 3)
    finally:
        spark.conf.unset("spark.tidewatt.historyEnd")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        [file] = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert (
        not Path(file.removeprefix("file:")).parents[1].exists()
        and Path(get_shared_folder(spark)).exists()
    )


def test_log_append_compacts_incrementally_without_listing_files(
    spark, tmp_path, monkeypatch
):
    log = Workspace(spark, str(tmp_path)).log("numbers", "id bigint")
    with monkeypatch.context() as patch:
        patch.delattr(type(log), "_written")
        for batch_no in [*range(8), 7, *range(8, 19)]:
            log.append(batch_no, spark.range(batch_no, batch_no + 1, numPartitions=1))
    assert sorted(log.read().toPandas().id) == list(range(19))
    sizes = [
        len(pd.read_parquet(tmp_path / "numbers" / f"through-{end}" / "v00001"))
        for end in range(1, 20)
    ]
    assert sizes == [*[1] * 7, 8, *[1] * 7, 8, 1, 1, 1]
    active_segments = {Path(file).parents[1].name for file in log.read().inputFiles()}
    assert (
        len(active_segments) == 5
        and len({Path(folder).name for folder in log.superseded()} - active_segments)
        == 14
    )


def test_cli_saves_job_result(spark, generated, tmp_path, capsys):
    main(["naive_holdout", generated, str(tmp_path)])
    output_path = capsys.readouterr().out.strip()
    assert Path(output_path).parent.name == "naive_holdout"
    assert_same_table(
        spark.read.parquet(output_path).toArrow(),
        run_named_statement(generated, "naive_holdout"),
    )
