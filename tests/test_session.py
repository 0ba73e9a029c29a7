from types import SimpleNamespace

import pytest

from barcast.session import run_concurrently, new_scratch_folder, session_settings


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Build a SparkSession stub with only the attributes that `new_scratch_folder` reads."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    first, second = (
        new_scratch_folder(make_stub_session("yarn", "/shared/"), "feed")
        for _ in range(2)
    )
    assert first.startswith("/shared/feed-") and first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_stub_session("yarn", None), "feed")


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "barcast.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("barcast.example", None),
    ) == ("8", None)


def test_concurrent_steps_inherit_job_group_and_finish_before_error_propagates(spark):
    context, completed = spark.sparkContext, []
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
