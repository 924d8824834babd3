"""Enforce a retention limit on personal data in the daily pipeline's seven tables."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from playstrata.operators.joins import lookup
from playstrata.plans import bronze, gold, silver
from playstrata.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PERSONAL_DATA_TABLES = (bronze.ACTIVITY_TABLE, silver.ACTIVITY_TABLE)


class ErasureIncomplete(RuntimeError):
    """Raised when rows erased from the current tables remain in versions from earlier runs."""


def erase_dormant_players(warehouse: Warehouse, cutoff: datetime) -> dict[str, int]:
    """Erase players whose rows all landed before ``cutoff``; return erased row counts per table.

    Bronze activity must have a ``landed_at`` column. Other players' rows and rows without a
    PlayerID are retained. Silver and gold are rebuilt even if bronze has nothing to erase, so a
    rerun completes an interrupted erasure.

    Old versions expire immediately, regardless of retention. The warehouse deletes only versions it
    wrote itself, so any from earlier runs are listed in an :class:`ErasureIncomplete` for
    manual removal.
    """
    activity = warehouse.read(bronze.ACTIVITY_TABLE)
    if "landed_at" not in activity.columns:
        raise ValueError("Bronze activity has no landed_at to tell dormant players by")
    counts_before = [warehouse.read(table).count() for table in _PERSONAL_DATA_TABLES]
    last_seen = activity.groupBy("PlayerID").agg(F.max("landed_at").alias("last_seen"))
    dormant = last_seen.filter(F.col("last_seen") < F.lit(cutoff))
    counts_after = [
        warehouse.replace(
            bronze.ACTIVITY_TABLE, lookup(activity, dormant, "PlayerID", "anti")
        ),
        silver.run(warehouse)[silver.ACTIVITY_TABLE.name],
    ]
    gold.run(warehouse)

    erased_counts = {}
    for table, before, after in zip(
        _PERSONAL_DATA_TABLES, counts_before, counts_after, strict=True
    ):
        erased_counts[warehouse.name(table)] = before - after
        logger.info("Erased %d rows from %s", before - after, warehouse.name(table))
    for table in (*_PERSONAL_DATA_TABLES, gold.GAME_TOTALS_TABLE, *gold.TABLES):
        warehouse.expire(table, keep=1)
    if stale_paths := [
        str(folder)
        for table in _PERSONAL_DATA_TABLES
        for folder in warehouse.expired(table, keep=1)
    ]:
        raise ErasureIncomplete(
            f"Remove these folders to finish the erasure: {', '.join(stale_paths)}"
        )
    return erased_counts
