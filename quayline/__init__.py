"""Spark reporting, booking and data-quality jobs for a passenger and cargo sea carrier."""

from quayline.session import build_session
from quayline.sinks.output import OutputFolder
from quayline.sources.tables import Tables
from quayline.sources.warehouse import Warehouse

__all__ = ["OutputFolder", "Tables", "Warehouse", "build_session"]
