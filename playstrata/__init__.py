"""A bronze, silver and gold warehouse for game telemetry, built on PySpark."""

from playstrata.session import build_session
from playstrata.sources.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
