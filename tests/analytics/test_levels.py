from playstrata.analytics.levels import progression_funnel
from playstrata.session import scoped_settings
from tests.comparison import executed_plan
from tests.records import game, create_games_df

# Disable broadcast joins and scale the skew thresholds down to the size of the test data.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def test_both_funnel_step_joins_split_skewed_partitions(spark):
    activity_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 9)) AS PlayerID",
        "'g' AS GameID",
        "10 + 35 * (id div 3 % 3) AS Level",
        "string(timestamp_seconds(1704067200 + id)) AS StartTime",
    )
    with scoped_settings(spark, SMALL_CLUSTER_SETTINGS):
        funnel_df = progression_funnel(activity_df, create_games_df(spark, [game()]))
        joins = [
            line
            for line in executed_plan(funnel_df).splitlines()
            if "SortMergeJoin" in line
        ]
        assert funnel_df.collect()[0][:4] == ("RPG", 10_001, 10_001, 10_001)
    step_joins = [line for line in joins if "PlayerID" in line]
    assert len(step_joins) >= 2 and all("skew=true" in line for line in step_joins)
