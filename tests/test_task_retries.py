"""Check that retries after a mid-task failure, such as executor loss, are idempotent."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata import Table
from playstrata.operators.scans import SegmentedScan
from playstrata.schemas import GAMES
from playstrata.session import scoped_settings
from playstrata.sources.landing import read_landing, write_files
from tests.comparison import collect_rows

ROW_COUNT = 400
NUMBER_ROWS = [(n,) for n in range(ROW_COUNT)]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted them."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retried_table_write_stores_and_counts_each_row_once(spark, warehouse):
    table = Table("silver", "numbers")
    assert (
        warehouse.replace(
            table, fail_first_task_attempt(spark.range(ROW_COUNT, numPartitions=2))
        )
        == ROW_COUNT
    )
    assert collect_rows(warehouse.read(table)) == NUMBER_ROWS


def test_retried_landing_write_creates_each_file_once(spark, tmp_path):
    files_df = spark.range(ROW_COUNT, numPartitions=2).select(
        F.format_string("Games/day/%d.json", "id").alias("path"),
        F.format_string('{"Game_Length": %d}', "id").alias("body"),
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert (
            write_files(fail_first_task_attempt(files_df), str(tmp_path)) == ROW_COUNT
        )
    assert (
        collect_rows(read_landing(spark, str(tmp_path), GAMES).select("Game_Length"))
        == NUMBER_ROWS
    )


def test_retried_segmented_scan_counts_each_row_once(spark):
    ones_df = fail_first_task_attempt(
        spark.range(ROW_COUNT, numPartitions=2)
    ).withColumn("one", F.lit(1))
    running_totals_df = SegmentedScan(ones_df, [], ["id"]).sums("one").rows()
    assert collect_rows(running_totals_df.select("id", "one_so_far")) == [
        (n, n + 1) for n in range(ROW_COUNT)
    ]
