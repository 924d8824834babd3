"""Reconciliation of the landed files and the warehouse layers.

Each check compares a metric in one layer with its counterpart in the next. A mismatch identifies
a layer that is stale or has dropped or duplicated rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.measures import sum_or_zero
from playstrata.operators.rows import union_by_name
from playstrata.plans import bronze, gold, silver
from playstrata.quality.landed_files import classify_files
from playstrata.schemas import GAMES, PLAYERS, Dataset
from playstrata.sources.warehouse import Warehouse


def reconcile(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Compare upstream ``expected`` values with ``stored`` values per ``layer`` and ``figure``."""
    bronze_games, bronze_activity, games, activity, genres, levels = map(
        warehouse.read,
        (*bronze.TABLES, *silver.TABLES, gold.GENRE_TABLE, gold.LEVEL_TABLE),
    )
    row_count = F.count("*")
    total_quests = F.sum("QuestsCompleted")
    quests_per_game = activity.groupBy("GameID").agg(
        total_quests.alias("QuestsCompleted")
    )
    classified_files = classify_files(files)
    expected = [
        _compute_layer_metrics(
            "bronze",
            classified_files,
            games=_expected_row_count(GAMES),
            activities=_expected_row_count(PLAYERS),
        ),
        _compute_layer_metrics(
            "silver", bronze_games.select("GameID").distinct(), games=row_count
        ),
        _compute_layer_metrics(
            "silver", bronze_activity, activities=row_count, quests=total_quests
        ),
        _compute_layer_metrics(
            "gold",
            quests_per_game.join(games, "GameID", "left_semi"),
            quests=total_quests,
        ),
        _compute_layer_metrics("gold", activity, levels=F.count_distinct("Level")),
    ]
    stored = [
        _compute_layer_metrics("bronze", bronze_games, games=row_count),
        _compute_layer_metrics("bronze", bronze_activity, activities=row_count),
        _compute_layer_metrics("silver", games, games=row_count),
        _compute_layer_metrics(
            "silver", activity, activities=row_count, quests=total_quests
        ),
        _compute_layer_metrics("gold", genres, quests=F.sum("Total_QuestsCompleted")),
        _compute_layer_metrics("gold", levels, levels=row_count),
    ]
    metrics_by_side = {"expected": expected, "stored": stored}
    return (
        union_by_name(
            union_by_name(metrics).withColumnRenamed("value", side)
            for side, metrics in metrics_by_side.items()
        )
        .groupBy("layer", "figure")
        .agg(*(sum_or_zero(side).alias(side) for side in metrics_by_side))
        .withColumn("is_balanced", F.col("expected") == F.col("stored"))
    )


def _compute_layer_metrics(
    layer: str, df: DataFrame, **aggregates: Column
) -> DataFrame:
    aggregated = df.agg(
        *(expr.cast("bigint").alias(name) for name, expr in aggregates.items())
    )
    metrics = aggregated.unpivot([], list(aggregates), "figure", "value")
    return metrics.withColumn("layer", F.lit(layer))


def _expected_row_count(dataset: Dataset) -> Column:
    row_count = F.when(F.col("status") == "broken", 1).otherwise(F.col("records"))
    return F.sum(F.when(F.col("dataset") == dataset.folder, row_count))
