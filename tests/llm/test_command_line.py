"""Tests for the training-data jobs CLI."""

import logging

import pyarrow.parquet as pq

from blotter.cli import main
from blotter.llm.__main__ import JOBS, PARSER
from tests.llm.corpus import read_sample_rows
from tests.support import sample_dir


def test_parser_lists_all_jobs_and_parses_options():
    assert all(job.__name__ in PARSER.format_help() for job in JOBS)
    assert PARSER.parse_args(
        ["source_mix", "data", "--weights", "2", "0.5"]
    ).weights == [2.0, 0.5]


def test_save_option_writes_job_output(spark, tmp_path, caplog):
    caplog.set_level(logging.WARNING, "blotter")
    main(
        [
            "formatted_conversations",
            sample_dir("sf0.001"),
            "--save",
            f"{tmp_path}/chats",
        ],
        PARSER,
    )
    assert sum(pq.read_table(tmp_path / "chats")["n_turns"].to_pylist()) == len(
        read_sample_rows("sf0.001", "conversations")
    )
