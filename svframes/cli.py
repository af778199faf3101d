"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from svframes.catalog import JOBS
from svframes.session import build_session

DESCRIPTION = "Cohort analytics for structural variants on Spark."
PREVIEW_ROWS = 20


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("svframes", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="store the result as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on N local cores, without spark-submit",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        parser.add_argument(flag, required=True, metavar="PATH")
    elif param.default is None:
        parser.add_argument(flag, metavar="PATH")
    elif isinstance(param.default, tuple):
        parser.add_argument(
            flag,
            nargs="*",
            default=param.default,
            help=f"default: {' '.join(param.default)}",
        )
    else:
        parser.add_argument(
            flag,
            type=type(param.default),
            default=param.default,
            help="default: %(default)s",
        )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    description: str = DESCRIPTION,
) -> None:
    options = vars(build_parser(jobs, description).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    spark = build_session(options.pop("local_cores"))
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(PREVIEW_ROWS)
