"""Tests for the sort order of the monitoring reports, which have no tie-breaking key."""

from stallbook.monitoring import jobs


def test_indexes_are_sorted_by_usage_then_size_desc_nulls_first(
    spark, awkward_dir, either_plan
):
    rows = jobs.least_used_indexes(spark, awkward_dir).collect()
    sort_keys = [
        (row.use_count, row.size_bytes is not None, -(row.size_bytes or 0))
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_sessions_above_threshold_are_sorted_by_duration_desc(
    spark, awkward_dir, either_plan
):
    durations = [
        row.duration_micros
        for row in jobs.long_running_sessions(spark, awkward_dir).collect()
    ]
    assert durations == sorted(durations, reverse=True)
    assert durations[-1] == 100_001
