"""Command line: `quayline JOB INPUT [options]`. A job's options are its function's keyword arguments."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from quayline.catalog import get_jobs
from quayline.session import build_session

_PARSERS = {date: date.fromisoformat, int: int, float: float}


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Callable] | None = None
) -> None:
    """Run a job from `catalog` (default: the carrier jobs), then write its result to --result or show its first rows."""
    catalog = catalog or get_jobs()
    options = vars(_build_parser(catalog).parse_args(argv))
    job = catalog[options.pop("job")]
    source = options.pop("input")
    result_path = options.pop("result")
    result_df = job(build_session(), source, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)


def _build_parser(catalog: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayline")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("input", help="folder that holds <table>.parquet")
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_PARSERS.get(type(param.default), str),
                default=param.default,
                required=param.name == "output",
                help=(
                    "folder for the published tables"
                    if param.name == "output"
                    else "default: %(default)s"
                ),
            )
    return parser
