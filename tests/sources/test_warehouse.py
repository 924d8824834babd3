import logging
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playstrata import Table, Warehouse
from playstrata.sources.warehouse import create_scratch_warehouse
from tests.comparison import collect_rows
from tests.crashes import dying_after
from tests.records import get_file_mtimes, create_df

UNPARTITIONED_TABLE = Table("gold", "Mixed_Case")
PARTITIONED_TABLE = Table("silver", "divided", ("day",))


def create_persistent_warehouse(spark, root, table_format="parquet"):
    return Warehouse(spark, str(root), table_format, prefix=f"w{uuid.uuid4().hex}_")


def create_failing_df(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error(F.lit("lost")))
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_catalog_and_path_reads_return_same_rows(spark, tmp_path, table_format):
    warehouse = create_persistent_warehouse(spark, tmp_path / "it's here", table_format)
    for version, row_count in enumerate((3, 2), start=1):
        assert (
            warehouse.replace(UNPARTITIONED_TABLE, spark.range(row_count)) == row_count
        )
        catalog_df = spark.table(warehouse.name(UNPARTITIONED_TABLE).upper())
        path = f"{tmp_path}/it's here/gold/mixed_case/v{version:08}"
        assert str(warehouse.location(UNPARTITIONED_TABLE)).endswith(path)
        path_df = spark.read.format(table_format).load(path)
        assert (
            collect_rows(catalog_df)
            == collect_rows(path_df)
            == [(n,) for n in range(row_count)]
        )
    assert spark.catalog.getDatabase(f"{warehouse.prefix}gold").locationUri.endswith(
        "here/gold"
    )


def test_table_can_be_replaced_from_itself_with_new_schema(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    warehouse.replace(
        UNPARTITIONED_TABLE,
        warehouse.read(UNPARTITIONED_TABLE).select(F.hex("id").alias("text"), "id"),
    )
    assert collect_rows(spark.table(warehouse.name(UNPARTITIONED_TABLE))) == [
        ("0", 0),
        ("1", 1),
    ]


def test_failed_write_preserves_existing_rows_and_does_not_log_success(
    spark, warehouse, caplog
):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    with caplog.at_level(logging.INFO, "playstrata"), pytest.raises(
        PySparkException, match="lost"
    ):
        caplog.clear()
        warehouse.replace(UNPARTITIONED_TABLE, create_failing_df(spark).toDF("id"))
    assert "Wrote" not in caplog.text
    assert collect_rows(spark.table(warehouse.name(UNPARTITIONED_TABLE))) == [
        (0,),
        (1,),
    ]
    assert get_file_mtimes(warehouse.root / "gold/_staging") == {}


def test_failed_first_write_does_not_create_table(spark, warehouse):
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(UNPARTITIONED_TABLE, create_failing_df(spark).toDF("id"))
    assert not warehouse.exists(UNPARTITIONED_TABLE)


def test_crash_before_replace_commits_preserves_existing_rows(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    with dying_after(moves=0):
        warehouse.replace(UNPARTITIONED_TABLE, spark.range(5))
    catalog_df = spark.table(warehouse.name(UNPARTITIONED_TABLE))
    assert (
        collect_rows(warehouse.read(UNPARTITIONED_TABLE))
        == collect_rows(catalog_df)
        == [(0,), (1,)]
    )


def test_readers_keep_their_snapshot_and_older_versions_are_deleted(spark, warehouse):
    for row_count in (1, 2):
        warehouse.replace(UNPARTITIONED_TABLE, spark.range(row_count))
    snapshot_dfs = [
        spark.table(warehouse.name(UNPARTITIONED_TABLE)),
        warehouse.read(UNPARTITIONED_TABLE),
    ]
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(3))
    assert [collect_rows(df) for df in snapshot_dfs] == [[(0,), (1,)]] * 2
    assert [version.name for version in warehouse.versions(UNPARTITIONED_TABLE)] == [
        "v00000002",
        "v00000003",
    ]


def test_versions_from_previous_run_are_listed_as_expired_but_not_deleted(
    spark, tmp_path
):
    previous_warehouse = create_persistent_warehouse(spark, tmp_path)
    current_warehouse = create_persistent_warehouse(spark, tmp_path)
    previous_warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    for row_count in (2, 3, 4):
        current_warehouse.replace(UNPARTITIONED_TABLE, spark.range(row_count))
    assert [
        version.name
        for version in current_warehouse.expired(UNPARTITIONED_TABLE, keep=2)
    ] == ["v00000001"]
    assert (
        previous_warehouse.sql(
            f"SELECT * FROM {previous_warehouse.name(UNPARTITIONED_TABLE)}"
        ).count()
        == 4
    )


def test_replace_partitions_leaves_other_partitions_untouched(spark, warehouse):
    warehouse.replace_partitions(
        PARTITIONED_TABLE, create_df(spark, "n int, day int", [(1, 1), (2, 2)])
    )
    first_day_mtimes = get_file_mtimes(warehouse.location(PARTITIONED_TABLE) / "day=1")
    warehouse.replace_partitions(
        PARTITIONED_TABLE, create_df(spark, "n int, day int", [(3, 2), (4, None)])
    )
    assert collect_rows(spark.table(warehouse.name(PARTITIONED_TABLE))) == [
        (1, 1),
        (3, 2),
        (4, None),
    ]
    assert (
        get_file_mtimes(warehouse.location(PARTITIONED_TABLE) / "day=1")
        == first_day_mtimes
        != {}
    )


@pytest.mark.parametrize("moves", range(5))
def test_next_write_completes_interrupted_partition_overwrite(spark, warehouse, moves):
    nested_table = Table("silver", "nested", ("day", "label"))

    def replace_partitions(*rows):
        warehouse.replace_partitions(
            nested_table, create_df(spark, "n int, day int, label string", rows)
        )

    replace_partitions((0, 1, "50%: a/b"), (1, 1, "kept"))
    with dying_after(moves):
        replace_partitions((2, 1, "50%: a/b"), (3, 1, None), (4, None, "new"))
    replace_partitions((5, 2, "later"))
    assert collect_rows(spark.table(warehouse.name(nested_table))) == [
        (1, 1, "kept"),
        (2, 1, "50%: a/b"),
        (3, 1, None),
        (4, None, "new"),
        (5, 2, "later"),
    ]


def test_recovery_does_not_commit_partitions_after_crash_during_staging(
    spark, warehouse
):
    warehouse.replace_partitions(
        PARTITIONED_TABLE, create_df(spark, "n int, day int", [(1, 1)])
    )
    with pytest.raises(SystemExit), warehouse.location(
        PARTITIONED_TABLE
    ).partial_replacement(1) as staging_dir:
        create_df(spark, "n int, day int", [(2, 1)]).write.parquet(
            str(staging_dir), partitionBy="day"
        )
        raise SystemExit
    warehouse.recover(PARTITIONED_TABLE)
    assert collect_rows(warehouse.read(PARTITIONED_TABLE)) == [(1, 1)]


def test_sql_discovers_tables_written_by_another_session(spark, tmp_path):
    create_persistent_warehouse(spark, tmp_path).replace(
        PARTITIONED_TABLE, create_df(spark, "n int, day int", [(5, 1)])
    )
    reader = create_persistent_warehouse(spark, tmp_path)
    assert collect_rows(
        reader.sql(
            f"SELECT n FROM {reader.name(PARTITIONED_TABLE)} WHERE day = :d", d=1
        )
    ) == [(5,)]


def test_sql_refreshes_file_index_only_after_table_changes(spark, tmp_path):
    reader = create_persistent_warehouse(spark, tmp_path)
    writer = create_persistent_warehouse(spark, tmp_path)

    def get_count_and_file_index_id() -> tuple[int, int]:
        df = reader.sql(f"SELECT * FROM {reader.name(UNPARTITIONED_TABLE)}")
        file_index = df._jdf.queryExecution().optimizedPlan().relation().location()
        return df.count(), spark._jvm.System.identityHashCode(file_index)

    write_cases = [
        (writer.replace, 2),
        (writer.append, 4),
        (reader.replace, 2),
        (writer.add_batch, 4),
    ]
    file_index_ids = set()
    for write, expected_count in write_cases:
        write(UNPARTITIONED_TABLE, spark.range(2))
        count, file_index_id = get_count_and_file_index_id()
        assert (
            count,
            file_index_id,
        ) == get_count_and_file_index_id() and count == expected_count
        file_index_ids.add(file_index_id)
    assert len(file_index_ids) == len(write_cases)


def test_rejects_database_name_collision_with_persistent_warehouse(spark, tmp_path):
    first_warehouse = create_persistent_warehouse(spark, tmp_path / "first")
    first_warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    second_warehouse = Warehouse(
        spark, str(tmp_path / "second"), prefix=first_warehouse.prefix
    )
    with pytest.raises(ValueError, match="prefix of its own"):
        second_warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    assert collect_rows(spark.table(first_warehouse.name(UNPARTITIONED_TABLE))) == [
        (0,)
    ]


def test_results_remain_valid_after_scratch_table_names_are_reused(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(1))
    original_df = warehouse.sql(f"SELECT * FROM {warehouse.name(UNPARTITIONED_TABLE)}")
    create_scratch_warehouse(spark).replace(UNPARTITIONED_TABLE, spark.range(5))
    assert collect_rows(original_df) == [(0,)]
