"""Command-line interface to convert files, load a topic using a settings file, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sinkready.operators.chain import SIDES
from sinkready.operators.flatten import NotFlatError
from sinkready.operators.folders import load_with_chain
from sinkready.operators.stringify import stringify
from sinkready.plans import (
    changes,
    conversions,
    dialects,
    loads,
    reports,
    stored,
    streams,
    topics,
)
from sinkready.settings import Settings, SettingsError
from sinkready.sinks.files import export_csv, write_table
from sinkready.sources.files import read_json_lines, read_parquet

# The JVM does not JIT-compile methods over 8000 bytes, a size that wide conversions can reach. This
# limit makes Spark split up the generated code instead.
SESSION_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by ``<module>.<function>``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": job
        for module in (
            conversions,
            dialects,
            loads,
            changes,
            topics,
            stored,
            reports,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (SettingsError, NotFlatError, OSError) as exc:
        parser.error(str(exc))
    except AnalysisException as exc:
        parser.error(str(exc).splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sinkready", description="Prepare nested data for flat sinks."
    )
    subparsers = parser.add_subparsers(required=True)

    convert = subparsers.add_parser(
        "convert", help="turn the nested columns of a table into JSON text"
    )
    convert.add_argument("source")
    convert.add_argument("output")
    convert.add_argument(
        "--from", dest="source_format", choices=["parquet", "json"], default="parquet"
    )
    convert.add_argument(
        "--to", dest="output_format", choices=["parquet", "csv"], default="parquet"
    )
    convert.add_argument(
        "--schema", help="the source's columns as DDL; required for JSON lines"
    )
    convert.add_argument(
        "--writer", help="bson (wrapped, the default) or mjson (plain)"
    )
    convert.add_argument("--mode", help="RELAXED (the default), EXTENDED or SHELL")
    convert.add_argument("--wrapper", help="one name under which to wrap all fields")
    convert.add_argument(
        "--include", help="comma-separated primitive columns to convert too"
    )
    convert.add_argument("--exclude", help="comma-separated columns to leave alone")
    convert.set_defaults(command=_convert)

    chain = subparsers.add_parser(
        "chain", help="load a stored topic with the conversions of a settings file"
    )
    chain.add_argument("source")
    chain.add_argument("output")
    chain.add_argument("settings_file")
    for side in SIDES:
        chain.add_argument(
            f"--{side}-type",
            default=side,
            help=f"another name of the step type that converts {side}s",
        )
    chain.set_defaults(command=_chain)

    run = subparsers.add_parser(
        "run", help="run a ready-made job and show the start of its result"
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="the job's folder; a job without files stores its result there as Parquet",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list
    )
    return parser


def _convert(arguments: argparse.Namespace) -> None:
    option_names = ("writer", "mode", "wrapper", "include", "exclude")
    settings = Settings.with_defaults(
        **{name: getattr(arguments, name) for name in option_names}
    )
    if arguments.source_format == "json" and not arguments.schema:
        raise SettingsError(
            "JSON lines need --schema, since a schema is never inferred"
        )
    read = read_json_lines if arguments.source_format == "json" else read_parquet
    write = export_csv if arguments.output_format == "csv" else write_table
    write(
        stringify(
            read(_get_spark_session(), arguments.source, arguments.schema), settings
        ),
        arguments.output,
    )


def _chain(arguments: argparse.Namespace) -> None:
    step_types = {arguments.key_type: "key", arguments.value_type: "value"}
    load_with_chain(
        _get_spark_session(),
        arguments.source,
        arguments.output,
        arguments.settings_file,
        step_types,
    )


def _run(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = jobs()[arguments.job]
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, arguments.data_dir, arguments.output)
    else:
        result_df = job(spark, arguments.data_dir)
        if arguments.output:
            result_df.write.parquet(arguments.output)
            result_df = spark.read.parquet(arguments.output)
    result_df.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    )
