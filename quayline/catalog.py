"""Job registry for the command line and schedulers."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from quayline import booking, models, network, plans, quality, reports, streaming

PACKAGES = (reports, booking, quality, plans, streaming, network, models)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and a source, and some take additional keyword arguments."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference queries by job name. They define the expected output and are not tuned for scale."""
    paths = (
        path
        for package in PACKAGES
        for path in Path(package.__file__).parent.glob("sql/*.sql")
    )
    return {path.stem: path.read_text() for path in sorted(paths)}
