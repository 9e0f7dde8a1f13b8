"""Test the command-line interface."""

from datetime import UTC, timedelta

import pyarrow.parquet as pq

from civicmart import cli
from tests.samples import at


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert "build_warehouse" in parser.format_help()
    for name, job in cli.get_all_jobs().items():
        assert parser.parse_args([name, "tables"]).job is job


def test_options_are_parsed_to_expected_types():
    arguments = [
        "pull_recent_incidents",
        "tables",
        "--as-of",
        "2024-03-04T09:00",
        "--lookback",
        "60",
        "--cap",
        "5",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.as_of, options.lookback, options.cap) == (
        at("09:00").replace(tzinfo=UTC),
        timedelta(minutes=1),
        5,
    )


def test_result_is_printed_or_written_to_parquet(spark, messy_dir, tmp_path, capsys):
    cli.main(["poll_gaps", messy_dir])
    assert "missed_slots" in capsys.readouterr().out
    cli.main(
        [
            "pull_recent_incidents",
            messy_dir,
            "--cap",
            "3",
            "--output",
            str(tmp_path / "pull"),
        ]
    )
    assert pq.read_table(tmp_path / "pull")["maybe_truncated"].to_pylist() == [True] * 3
