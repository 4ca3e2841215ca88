"""Scratch folders live under the session's checkpoint directory."""

import os

from cardledger.workspace import checkpoint_root, glob_directories, list_subdirectories, path_exists, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/")
    assert not path_exists(spark, a)


def test_listings(spark, tmp_dir):
    for name in ("d=1/l=a", "d=1/l=b", "d=2/l=c"):
        os.makedirs(os.path.join(tmp_dir, name))
    open(os.path.join(tmp_dir, "file.txt"), "w").close()
    assert list_subdirectories(spark, tmp_dir) == ["d=1", "d=2"]
    assert [p.rsplit("/", 2)[-2:] for p in glob_directories(spark, f"{tmp_dir}/d=*/l=*")] == [
        ["d=1", "l=a"], ["d=1", "l=b"], ["d=2", "l=c"]
    ]
    assert list_subdirectories(spark, os.path.join(tmp_dir, "missing")) == []
    assert glob_directories(spark, os.path.join(tmp_dir, "missing", "*")) == []
