import pytest

from tests.support import assert_matches_reference
from wellfix.cli import main
from wellfix.jobs import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_arguments_are_passed_to_job(spark, tables, tmp_path):
    output = str(tmp_path / "report")
    main(
        [
            "discrepancy_report",
            tables("sf0.01"),
            "--threshold-m",
            "100",
            "--prefix",
            "042",
            "--output",
            output,
        ]
    )
    assert_matches_reference(
        spark.read.parquet(output), tables("sf0.01"), "snapshot_prefix_report"
    )


def test_tables_are_written_to_specified_warehouse(spark, tables, tmp_path, capsys):
    main(
        [
            "standardize_sp",
            tables("sf0.001"),
            "--warehouse",
            str(tmp_path),
            "--schema-prefix",
            "cli_",
        ]
    )
    assert "uwi_14" in capsys.readouterr().out
    assert {
        row.srid
        for row in spark.table("cli_silver.well_header_sp")
        .select("geom.srid")
        .dropna()
        .collect()
    } == {4326}


@pytest.mark.parametrize("threshold", ["-5", "far"])
def test_invalid_threshold_exits_with_error(spark, tables, capsys, threshold):
    with pytest.raises(SystemExit, match="2"):
        main(["discrepancy_report", tables("sf0.001"), f"--threshold-m={threshold}"])
    assert "threshold" in capsys.readouterr().err.splitlines()[-1]
