"""Command-line interface: `blotter JOB DATA_DIR [options]`. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any, get_args, get_origin

from blotter.jobs import JOBS, Job
from blotter.session import build_session
from blotter.sources.csv_files import OPEN_QUOTE_RULES, REFUSE
from blotter.sources.readers import DataFolder, MissingColumnError
from blotter.sources.writers import write_csv


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, log to stdout, and save or preview the result."""
    options = vars((parser or build_parser()).parse_args(argv))
    name, job, master, output_path, preview_rows = (
        options.pop(option) for option in ("name", "job", "master", "save", "show")
    )
    source_paths = {
        table: path
        for table, _, path in (
            source.partition("=") for source in options.pop("source")
        )
    }
    options["data_dir"] = DataFolder(
        options["data_dir"], source_paths, options.pop("open_quotes")
    )
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"blotter {name}", master), **options)
    except (FileNotFoundError, MissingColumnError) as error:
        raise SystemExit(f"blotter {name}: {error}") from error
    if output_path is None:
        result_df.show(preview_rows, truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path, "error")
    else:
        result_df.write.parquet(output_path)


def build_parser(
    jobs: Mapping[str, Job] = JOBS,
    description: str = "Load, check and analyse police incident reports.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="blotter", description=description)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the sources, as raw files or Parquet"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--source",
            metavar="TABLE=PATH",
            action="append",
            default=[],
            help="a source's own path",
        )
        subparser.add_argument(
            "--open-quotes",
            choices=OPEN_QUOTE_RULES,
            default=REFUSE,
            help="at a CSV line's end",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="new folder for the result: Parquet, or CSV for *.csv",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default_text = str(
                getattr(parameter.default, "__name__", parameter.default)
            ).replace("%", "%%")
            help_text = (
                f"default: {default_text}"
                if parameter.default is not None and len(default_text) < 80
                else None
            )
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help=help_text,
                **_argparse_options_for(parameter.annotation),
            )


def _argparse_options_for(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to `add_argument` options. Callables are specified as `package.module:function`."""
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_options_for(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Callable:
        return {"type": pkgutil.resolve_name}
    return {
        "type": annotation if annotation in (int, float) else _resolve_file_argument
    }


def _resolve_file_argument(value: str) -> str:
    """Expand an argument such as `@report.sql` to that local file's contents. Return other values unchanged."""
    return (
        Path(value[1:]).read_text(encoding="utf-8") if value.startswith("@") else value
    )
