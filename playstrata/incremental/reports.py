"""Refresh the gold reports incrementally and reconstruct their history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.times import DAY, HOUR, add_seconds, utc_date, utc_month
from playstrata.operators.rows import union_by_name
from playstrata.plans import gold
from playstrata.sources.scratch import scratch_folder
from playstrata.sources.storage import Folder
from playstrata.sources.warehouse import Table, Warehouse

# Partial aggregates, a few rows per increment, from which all three reports are derived.
TOTALS_TABLE = Table("gold", "report_totals", ("increment",))
_TOTALS_KEYS = ("catalogued", "Genre", "Level")
_REPORT_BUILDERS = {
    gold.SESSION_TABLE: gold.session_report,
    gold.GENRE_TABLE: lambda totals_df: gold.build_genre_report(
        totals_df.filter("catalogued")
    ),
    gold.LEVEL_TABLE: gold.level_report,
}

DAILY_RUN_HOUR = 20


def add_increment(
    warehouse: Warehouse,
    activity_df: DataFrame,
    games_df: DataFrame,
    increment: int,
    tables: Sequence[Table] = gold.TABLES,
    on_full_run: bool = True,
) -> None:
    """Add new silver activity to the stored totals and refresh the gold ``tables`` from them.

    Totals are partitioned by ``increment``, so a replay overwrites them instead of double counting.
    Activity keeps the genre that its game had in ``games_df`` when it was added.

    The reports cover the last full gold run, if any, plus all later increments. Set
    ``on_full_run=False`` when loading the entire history as increments.
    """
    has_base = on_full_run and warehouse.exists(gold.GAME_TOTALS_TABLE)
    base_version = warehouse.location(gold.GAME_TOTALS_TABLE).name if has_base else ""
    metadata_cols = {"base": F.lit(base_version), "increment": F.lit(increment)}
    totals_df = _aggregate_by_genre(
        gold.game_totals(activity_df), games_df
    ).withColumns(metadata_cols)
    warehouse.replace_partitions(TOTALS_TABLE, totals_df)
    subtotals = [
        warehouse.read(TOTALS_TABLE).filter(
            F.coalesce("base", F.lit("")) == base_version
        )
    ]
    if has_base:
        subtotals.append(
            _aggregate_by_genre(warehouse.read(gold.GAME_TOTALS_TABLE), games_df)
        )
    warehouse.replace_all(
        {table: _REPORT_BUILDERS[table](union_by_name(subtotals)) for table in tables}
    )


def _aggregate_by_genre(game_totals_df: DataFrame, games_df: DataFrame) -> DataFrame:
    lookup_df = games_df.select(
        "GameID", "Genre", "Game_Length", F.lit(True).alias("catalogued")
    )
    enriched_df = gold.with_length_totals(
        game_totals_df.join(lookup_df, "GameID", "left")
    ).drop("GameID")
    sum_exprs = (
        F.sum(name).alias(name)
        for name in enriched_df.columns
        if name not in _TOTALS_KEYS
    )
    return (
        enriched_df.fillna({"catalogued": False}).groupBy(*_TOTALS_KEYS).agg(*sum_exprs)
    )


def split_monthly_increments(activity_df: DataFrame) -> dict[int, DataFrame]:
    """Split silver activity by landing month, keeping only the columns the reports need.

    Keys are month start dates in days since the Unix epoch. The data is written once, partitioned
    by month, so each increment scans only its own partition.
    """
    spark = activity_df.sparkSession
    staging_dir = Folder(spark, scratch_folder(spark, "months"))
    month = F.unix_date(utc_month("landed_at")).alias("month")
    projected_df = activity_df.select(
        "GameID", "Level", "SessionDuration", *gold.MEASURES, month
    )
    projected_df.write.parquet(str(staging_dir), partitionBy="month")
    reader = spark.read.schema(projected_df.drop("month").schema)
    month_starts = sorted(
        int(name.removeprefix("month=")) for name in staging_dir.subfolders()
    )
    return {
        day: reader.parquet(str(staging_dir / f"month={day}")) for day in month_starts
    }


def genre_metrics_by_increment(totals_df: DataFrame) -> DataFrame:
    """Return the cumulative genre report as of each increment, applied in ascending order."""
    measure_cols = [
        "quests",
        "seconds_sum",
        "seconds_count",
        "length_sum",
        "length_count",
    ]
    all_increments = totals_df.agg(F.collect_set("increment")).scalar()
    exploded_df = (
        totals_df.filter("catalogued")
        .select("Genre", F.col("increment").alias("added_in"), *measure_cols)
        .withColumn("increment", F.explode(all_increments))
        .filter(F.col("increment") >= F.col("added_in"))
    )
    return gold.build_genre_report(exploded_df, "increment")


def session_metrics_by_run(
    activity_df: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Reconstruct the session report as of each daily run that had new silver activity.

    A run at ``run_hour`` UTC includes rows that landed strictly before it. Activity is
    pre-aggregated, so the running-total window processes only one row per day.
    """
    run_date = utc_date(add_seconds("landed_at", DAY - run_hour * HOUR)).alias(
        "run_date"
    )
    daily_df = gold.aggregate_activity(
        activity_df, run_date, measures=gold.SESSION_MEASURES
    )
    running_window = Window.orderBy("run_date")
    cumulative_df = daily_df.select(
        "run_date",
        F.col("activities").alias("new_rows"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in daily_df.drop("run_date").columns
        ),
    )
    totals_df = cumulative_df.withColumnRenamed("activities", "total_rows")
    return gold.session_report(totals_df, "run_date", "new_rows", "total_rows")


def compare_session_metrics(**datasets: DataFrame) -> DataFrame:
    """Return one session report row per silver activity dataset, with its name in ``basis``."""
    totals_df = union_by_name(
        gold.aggregate_activity(df, measures=gold.SESSION_MEASURES).withColumn(
            "basis", F.lit(basis)
        )
        for basis, df in datasets.items()
    )
    return gold.session_report(totals_df, "basis", "activities")
