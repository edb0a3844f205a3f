"""Session helpers: the shared folder comes from the session, work folders are fresh."""

from __future__ import annotations

from lodestream.session import new_work_dir, path_exists, shared_dir


def test_work_dirs_are_fresh_and_below_the_shared_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert not path_exists(spark, a)
