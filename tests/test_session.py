"""Work-folder helpers read the session's checkpoint folder and never reuse a run folder."""

from clickwise.session import fresh_dir, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    assert work_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_fresh_dirs_are_distinct_and_under_the_work_dir(spark):
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(work_dir(spark) + "/job/") and second.startswith(work_dir(spark) + "/job/")
