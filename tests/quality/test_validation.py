from playstrata.quality import validation
from tests.comparison import collect_rows, collect_values
from tests.records import create_activity_df, make_activity

CASES = [
    (make_activity(), ""),
    (make_activity(), ""),
    (make_activity(EndTime=None), ""),
    (make_activity(StartTime="2024-03-01T11:00:00.9"), ""),
    (make_activity(PlayMode=None), "missing_field"),
    (make_activity(EndTime=""), "bad_time"),
    (make_activity(EndTime="2024-03-01T11:00:00+02:00"), "ends_before_start"),
    (make_activity(ActivityType=" AFK"), "unknown_category"),
    (make_activity(Level=101), "out_of_range"),
    (
        make_activity(Level=None, Deaths=-1, StartTime="n/a"),
        "missing_field,bad_time,out_of_range",
    ),
]


def test_rejection_reasons_list_failed_rules_in_order(spark):
    validated_df = validation.with_rejection_reasons(
        create_activity_df(spark, [record for record, _ in CASES])
    )
    assert collect_values(validated_df.select("reasons")) == [
        reasons for _, reasons in CASES
    ]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse):
    activity_df = create_activity_df(spark, [record for record, _ in CASES])
    counts = validation.quarantine_invalid_activity(warehouse, activity_df)
    assert counts == {"accepted_activity": 4, "quarantined_activity": 6}
    quarantined_df = warehouse.read(validation.QUARANTINE_TABLE).drop("reasons")
    assert collect_rows(
        warehouse.read(validation.ACCEPTED_TABLE).union(quarantined_df)
    ) == collect_rows(activity_df)
