"""The shared work folder comes from the session's checkpoint setting."""

from lessonscope.session import work_dir


def test_work_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = work_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert work_dir(spark) == folder
    assert spark.sparkContext.getCheckpointDir()
