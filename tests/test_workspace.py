"""The shared folder comes from the session's setting; fresh folders never collide."""

from __future__ import annotations

from storelens.workspace import fresh_dir, shared_dir


def test_shared_dir_uses_the_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")


def test_fresh_dirs_are_unique_and_below_the_shared_folder(spark):
    a, b = fresh_dir(spark, "out"), fresh_dir(spark, "out")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/out-")
