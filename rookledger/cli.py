"""Run a job, or an SQL statement over the tables and views, from the command line."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rookledger.catalog import discover_jobs
from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators.rules import UnregisteredPlayerError
from rookledger.plans.views import publish_views
from rookledger.session import build_session
from rookledger.sources import scratch
from rookledger.sources.database import Database

Commands = dict[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, commands: Commands | None = None) -> None:
    """Run one of ``commands`` (the federation jobs by default), then show or save its result."""
    options = vars(
        _build_parser(commands or {**discover_jobs(), "sql": sql}).parse_args(argv)
    )
    job = options.pop("job")
    output_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="rookledger: %(message)s")
    logging.getLogger("rookledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch.cleaning_up():
        try:
            result = job(spark, **options)
        except (FileNotFoundError, UnregisteredPlayerError) as error:
            raise SystemExit(f"rookledger: {error}") from None
        if output_dir:
            result.write.parquet(output_dir)
        else:
            result.show(num_rows, truncate=60)


def sql(
    spark: SparkSession, data_dir: str, statement: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a Spark SQL statement against the stored tables and named views."""
    db = Database(spark, data_dir)
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens.intersection(db.names()):
        db.table(name).createOrReplaceTempView(name)
    publish_views(db, as_of, only=tokens, replace=True)
    return spark.sql(statement)


def _build_parser(commands: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rookledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(commands.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each job parameter after ``spark``, based on its type annotation."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        annotation = parameter.annotation
        arg_type = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name)
        elif arg_type is datetime:
            now = datetime.now(UTC).replace(microsecond=0)
            parser.add_argument(
                flag, type=_parse_utc_datetime, default=now, help="default: now, in UTC"
            )
        elif get_origin(arg_type) is list:
            parser.add_argument(flag, nargs="+", type=get_args(arg_type)[0])
        elif arg_type == tuple[int, int]:
            parser.add_argument(flag, nargs=2, type=int, default=default, metavar="ID")
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            converter = date.fromisoformat if arg_type is date else arg_type
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
