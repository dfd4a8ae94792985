import pytest

from salescast.cli import discover_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_report_is_written_under_job_name(spark, awkward, tmp_path, capsys):
    main(["head_rows", "--input", awkward, "--output", str(tmp_path), "--count", "3"])
    assert spark.read.parquet(str(tmp_path / "head_rows")).count() == 3
    assert "row_no" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_cli_options(spark, awkward, tmp_path, capsys):
    main(
        [
            "last_month_submission",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--single-file",
        ]
    )
    assert len(list(tmp_path.glob("submissions/last_month/*.csv"))) == 1
    main(["table_profile", "--input", awkward, "--tables", "shops", "item_categories"])
    assert "shop_name" in capsys.readouterr().out
