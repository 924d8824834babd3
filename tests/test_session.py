import time

import pytest

from playstrata.session import scoped_settings, session_settings, run_concurrently


def test_only_delta_requires_session_extension():
    assert "spark.sql.extensions" in session_settings("delta")
    assert "spark.sql.extensions" not in session_settings("parquet")


def test_scoped_settings_restores_config_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise OSError
    assert spark.conf.getAll == original_conf


def test_concurrent_jobs_finish_when_one_fails(spark):
    finished = []

    def failing_job():
        raise OSError

    def slow_job():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(OSError):
        run_concurrently(spark, [failing_job, slow_job])
    assert finished
