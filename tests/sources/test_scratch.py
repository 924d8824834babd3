from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playstrata.sources import scratch
from playstrata.sources.storage import Folder
from tests.comparison import collect_rows


def test_materializes_rows_in_configured_checkpoint_dir(spark):
    materialized_df, total = scratch.materialize_with_aggregate(
        spark.range(4), F.sum("id")
    )
    assert (collect_rows(materialized_df), total) == ([(0,), (1,), (2,), (3,)], 6)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(mock_spark, "rows")


def test_materialize_steps_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def run_steps():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert collect_rows(scratch.materialize_steps(spark, run_steps)) == [(1,), (2,)]
    assert not any(
        Folder(spark, path).exists() for path in intermediate_dfs[0].inputFiles()
    )
