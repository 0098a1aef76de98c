"""Tests for reading and writing CSV. The file contents defined here are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lapsewatch.plans.ingest.extracts import (
    clean_activity_logs,
    extract_population_activity,
)
from lapsewatch.plans.modelling import baselines
from lapsewatch.plans.modelling.from_files import features_from_files
from lapsewatch.plans.profiling import histories
from lapsewatch.scratch import create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.csv_files import validate_csv, publish_csv, read_csv, write_csv
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import POPULATION, SOURCE_TABLES, TRANSACTION
from lapsewatch.sources.tables import CsvTables, ParquetTables
from tests.made_up import EDGE_CASE_KEYS, write_tables
from tests.support import (
    assert_same_rows,
    read_csv_files,
    read_csv_records,
    connect_duckdb,
    sample_data_dir,
    settings,
)


def test_round_trip_preserves_strings(spark, folder):
    rows = [
        (key, 0.1 + i)
        for i, key in enumerate([*EDGE_CASE_KEYS, None, '"', "\r\n", "\\"])
    ]
    published_df = publish_csv(
        create_small_df(spark, rows, "msno string, score double"), folder
    )
    assert sorted(published_df.collect(), key=lambda row: row.score) == rows


def test_files_without_multiline_fields_are_splittable(spark, folder):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "concat('say \"', id, '\", twice') AS msno"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        published_rows = (
            publish_csv(df, folder).withColumn("task", F.spark_partition_id()).collect()
        )
    assert len(read_csv_files(folder)) == 1 < len({row.task for row in published_rows})
    assert_same_rows([row[:1] for row in published_rows], df.collect())


def test_columns_are_resolved_by_name(spark, tmp_path):
    text = ",is_churn,note,msno\r\n0,1.0,x,a\r\n1,,y, b\r\n2,10.00,z,\r\n"
    (tmp_path / "list.csv").write_text(text)
    df = read_csv(spark, str(tmp_path / "list.csv"), POPULATION)
    assert df.collect() == [("a", 1), (" b", None), (None, 10)]


def test_malformed_lines_are_flagged_by_validation_and_fail_read(spark, tmp_path):
    errors_by_line = {"1,b,x": "bad_value", "2,c,1.5": "bad_value"}
    errors_by_line |= {"3,d": "wrong_width", "4,e,1,1": "wrong_width"}
    (tmp_path / "list.csv").write_text(
        "\n".join([",msno,is_churn", "0,a,1", *errors_by_line])
    )
    validated_df = validate_csv(spark, str(tmp_path), POPULATION)
    assert dict(
        validated_df.select("line_text", "fault").collect()
    ) == errors_by_line | {None: None}
    assert validated_df.filter("fault IS NULL").select("msno").collect() == [("a",)]
    with pytest.raises(Exception, match="bad_value in list.csv: 1,b,x"):
        read_csv(spark, str(tmp_path), POPULATION).collect()


def test_features_from_files_quarantines_and_counts_malformed_lines(
    spark, tmp_path, caplog
):
    tables = ParquetTables(spark, sample_data_dir("sf0.001"))
    raw_dir = tmp_path / "raw"
    for name in [*DEFAULT_CYCLE.tables, *SOURCE_TABLES]:
        write_csv(tables.read(name), f"{raw_dir}/{name}")
    (raw_dir / "train_population" / "more.csv").write_text(
        "msno,is_churn\ngood,1\nbad,x\ncut\n"
    )
    matrix_df = features_from_files(spark, str(raw_dir), f"{tmp_path}/out")
    assert matrix_df.filter("msno IN ('good', 'bad', 'cut')").select(
        "msno"
    ).collect() == [("good",)]
    quarantined_df = SavedTable(
        spark, f"{tmp_path}/out/extracts/2017-02-28/damaged/train_population"
    ).read()
    assert sorted(quarantined_df.collect()) == [
        ("more.csv", "bad_value", "bad,x"),
        ("more.csv", "wrong_width", "cut"),
    ]
    assert "'wrong_width': 1" in caplog.text


@pytest.mark.parametrize("split_bytes", ["128m", "1k"])
def test_seq_follows_file_and_line_order_for_any_split_size(
    spark, tmp_path, split_bytes
):
    for name, lines in {
        "1": range(5),
        "2": range(5, 2000),
        "3": range(2000, 2300),
    }.items():
        (tmp_path / f"part_{name}.csv").write_text(
            "\n".join(["line", *map(str, lines)])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        rows = read_csv(
            spark, str(tmp_path), {"seq": "bigint", "line": "int"}
        ).collect()
    assert sorted(rows) == [(line + 1, line) for line in range(2300)]


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "list.csv").write_text("msno,label\na,1\n")
    with pytest.raises(ValueError, match="is_churn"):
        read_csv(spark, str(tmp_path), POPULATION)


def test_header_mismatch_raises_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text("msno,is_churn\na,1\n")
    (tmp_path / "2.csv").write_text("is_churn,msno\n0,b\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), POPULATION).collect()


def test_raw_exports_support_missing_seq_and_custom_metrics(spark, tmp_path):
    payments = [
        ",".join(TRANSACTION),
        "a,1,30,9,9,1,0,20170101,0",
        "a,2,30,9,9,1,0,20170101,0",
    ]
    (tmp_path / "payments.csv").write_text("\n".join(payments))
    (tmp_path / "activity_logs.csv").write_text("msno,date,minutes\na,20170101.0,2.5\n")
    tables = CsvTables(spark, str(tmp_path), metrics={"minutes": "double"})
    assert [row.payment_method_id for row in tables.payments.sort("seq").collect()] == [
        1,
        2,
    ]
    assert tables.activity_logs.collect() == [("a", 20170101, 2.5)]


def test_extract_files_respect_row_limit_and_have_headers(spark, folder):
    data_dir = sample_data_dir("sf0.001")
    extract_population_activity(spark, data_dir, folder, max_rows_per_file=100)
    population_sql = (
        "SELECT msno FROM train_population UNION SELECT msno FROM score_population"
    )
    for name in SOURCE_TABLES:
        expected = connect_duckdb(data_dir).sql(
            f"FROM {name} WHERE msno IN ({population_sql})"
        )
        files = read_csv_files(f"{folder}/csv_extracts/{name}")
        assert all(
            header == expected.columns and len(lines) <= 100 for header, *lines in files
        )
        assert sum(len(lines) - 1 for lines in files) == len(expected.fetchall())


def test_exported_histories_are_sorted_across_files(
    spark, folder, awkward_data, as_if_large
):
    histories.export_cancel_histories(spark, awkward_data, folder)
    histories.export_histories(spark, awkward_data, folder)
    export_dirs = [
        f"{folder}/histories",
        *Path(folder).glob("cancel_histories/*/side=*"),
    ]
    assert len(export_dirs) == 3
    assert len(read_csv_files(export_dirs[0])) == 8
    for export_dir in export_dirs:
        sort_keys = [
            (row["msno"], float(row["transaction_date"] or "inf"), int(row["seq"]))
            for row in read_csv_records(export_dir)
        ]
        assert sort_keys == sorted(sort_keys)


def test_preview_row_limit_truncates_mid_history(spark, awkward_data):
    all_rows = sorted(histories.cancel_history_preview(spark, awkward_data).collect())
    preview_df = histories.cancel_history_preview(spark, awkward_data, rows=25)
    assert sorted(preview_df.collect()) == all_rows[:25]


def test_split_by_last_payment_saves_earlier_cancellers(spark, folder):
    data_dir = sample_data_dir("sf0.01")
    later_df = histories.split_by_last_payment(spark, data_dir, folder)
    earlier_df = (
        SavedTable(spark, f"{folder}/cancellers").read().filter("side = 'earlier'")
    )
    assert (
        earlier_df.count()
        == earlier_df.filter("last_date < DATE '2016-06-30'").count()
        > 0
    )
    assert later_df.join(earlier_df, "msno").isEmpty()


def test_cleaning_preserves_all_log_rows(spark, folder, awkward_data):
    clean_activity_logs(spark, awkward_data, folder)
    stored_df = SavedTable(spark, f"{folder}/clean_activity").read()
    logs_df = ParquetTables(spark, awkward_data).activity_logs
    raw_date_expr = "coalesce(stored_date, int(replace(string(log_date), '-')))"
    restored_df = stored_df.selectExpr("msno", raw_date_expr, *logs_df.columns[2:])
    assert_same_rows(restored_df.collect(), logs_df.collect())


def test_predictions_file_can_be_summarised_and_evaluated(spark, folder):
    data_dir = sample_data_dir("sf0.001")
    baselines.carry_forward_baseline(spark, data_dir, folder)
    path = f"{folder}/carry_forward/predictions/version=1"
    assert {tuple(lines[0]) for lines in read_csv_files(path)} == {("msno", "is_churn")}
    summary_df = baselines.score_summary(spark, data_dir, predictions=path)
    assert_same_rows(
        summary_df.collect(), baselines.score_summary(spark, data_dir).collect()
    )

    log_loss_df = baselines.prediction_log_loss(
        spark, data_dir, predictions=path
    ).filter("cohort = 'all'")
    unscored_sql = (
        "SELECT msno FROM train_population EXCEPT SELECT msno FROM score_population"
    )
    assert log_loss_df.first().unscored == len(
        connect_duckdb(data_dir).sql(unscored_sql).fetchall()
    )


@pytest.mark.parametrize(
    "job", [baselines.score_summary, baselines.prediction_log_loss]
)
def test_predictions_file_errors_are_raised_or_logged(spark, tmp_path, caplog, job):
    population = [("a", 0), ("b", 1)]
    data_dir = write_tables(
        tmp_path, train_population=population, score_population=population
    )

    def run_job(*lines: str):
        (tmp_path / "scores.csv").write_text("\n".join(["msno,is_churn", *lines]))
        return job(spark, data_dir, predictions=f"{tmp_path}/scores.csv")

    with pytest.raises(ValueError, match="repeats 1 keys and has 2 scores outside"):
        run_job("a,0.1", "a,0.1", "stranger,7.5", "b,NaN")
    run_job("a,0.1", "stranger,0.2", ",0.3")
    assert "2 unknown keys and lacks 1 subscribers" in caplog.text
