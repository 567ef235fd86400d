"""Test the command-line interface."""

import logging

import pytest

from blotter.cli import build_parser, main
from blotter.jobs import JOBS
from tests.support import make_data_dir, listing, read_output_lines


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.WARNING, "blotter")


def test_help_lists_and_describes_every_job(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    data_dir = make_data_dir(
        tmp_path,
        incidents_2010s=[
            listing(1),
            listing(2, vict_age="9"),
            listing(3, vict_age="8"),
        ],
    )
    main(
        [
            "victim_age_bands",
            data_dir,
            "--keyword",
            "theft",
            "--edges",
            "10",
            "--labels",
            "young",
            "old",
        ]
    )
    assert "|young    |2      |" in capsys.readouterr().out
    rule_args = ["--rule", "builtins:len", "--result-type", "int"]
    main(
        [
            "victim_age_bands_udf",
            data_dir,
            "--keyword",
            "theft",
            *rule_args,
            "--save",
            f"{tmp_path}/digits.csv",
        ]
    )
    assert read_output_lines(tmp_path / "digits.csv") == [
        "age_group,victims",
        "1,2",
        "2,1",
    ]


def test_sql_statements_can_be_read_from_files(tmp_path):
    (tmp_path / "last.sql").write_text("SELECT 2")
    options = build_parser().parse_args(
        ["adhoc_sql", "data", "--statements", "SELECT 1", f"@{tmp_path}/last.sql"]
    )
    assert options.statements == ["SELECT 1", "SELECT 2"]


def test_missing_source_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no zip_income"):
        main(["income_per_person", str(tmp_path)])
