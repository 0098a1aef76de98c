import pytest

from lapsewatch.cli import discover_jobs, main
from tests.support import sample_data_dir


def test_every_job_has_help(capsys):
    for command in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            main([*command, "--help"])
        assert exc_info.value.code == 0
    assert "--stayers-per-churner" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, folder):
    path_args = [
        "--data-dir",
        sample_data_dir("sf0.001"),
        "--out-dir",
        folder,
        "--save",
        f"{folder}/result",
    ]
    main(
        [
            "monthly_snapshot_backfill",
            *path_args,
            "--cutoff",
            "2016-06-30",
            "--months",
            "2",
        ]
    )
    cutoffs = (
        spark.read.parquet(f"{folder}/result").select("cutoff").distinct().collect()
    )
    assert sorted(str(cutoff) for (cutoff,) in cutoffs) == ["2016-05-31", "2016-06-30"]


def test_prints_result_when_not_saved(spark, capsys):
    main(["class_balance", "--data-dir", sample_data_dir("sf0.001")])
    assert "is_churn" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", [["--preset", "deepest"], ["--cutoff", "2017-02-30"]]
)
def test_rejects_invalid_option_before_running_job(capsys, option):
    with pytest.raises(SystemExit):
        main(["train_and_score", "--data-dir", "unused", *option])
    assert f"argument {option[0]}: invalid" in capsys.readouterr().err
