import zipfile
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from claimcast import workspace
from claimcast.session import ship_package


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


def test_temporary_table_is_removed_even_after_an_error(spark):
    with pytest.raises(KeyError), workspace.short_lived_tables():
        (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert workspace.glob_paths(spark, file)
        raise KeyError
    assert not workspace.glob_paths(spark, file)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_package_is_shipped_once(spark):
    ship_package(spark)
    ship_package(spark)
    (archive_name,) = [
        file.rsplit("/")[-1]
        for file in spark.sparkContext.listFiles
        if "/claimcast-" in file
    ]
    assert (
        "claimcast/models/tabled.py"
        in zipfile.ZipFile(SparkFiles.get(archive_name)).namelist()
    )


def test_small_files_round_trip(spark, tmp_path):
    path = workspace.child(tmp_path, "with space", "note.bin")
    workspace.put_bytes(spark, path, bytes(range(256)))
    assert workspace.read_bytes(spark, path) == bytes(range(256))
