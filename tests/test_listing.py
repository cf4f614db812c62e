import os
import shutil

import pytest
from pyspark.sql.functions import count, spark_partition_id, unix_seconds
from argumark.session import materialize
from argumark.sources import listing
from argumark.sources.folders import read_essay_files, read_submission_files
from argumark.sources.listing import list_files
from tests.comparison import assert_same_rows
from tests.samples import at, body


def write(path, content: str, mtime_minutes: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (0, at(mtime_minutes).timestamp()))


def test_sharded_directory_is_listed_in_parallel_and_matches_flat_directory(
    spark, tmp_path, monkeypatch
):
    flat_dir = tmp_path / "flat"
    nested_dir = tmp_path / "nested"
    for i in range(120):
        name = f"{i:03d}.txt"
        write(flat_dir / name, "word " * i, i)
        write(nested_dir.joinpath(*name[2::-1][: i % 4], name), "word " * i, i)
    write(nested_dir / "old copy.txt" / "007.txt", "superseded", 0)
    shutil.copytree(flat_dir, nested_dir / "_temporary", copy_function=shutil.copy)
    (nested_dir / "1" / "loop").symlink_to(nested_dir)
    assert_same_rows(
        read_essay_files(spark, str(nested_dir)), read_essay_files(spark, str(flat_dir))
    )
    assert list_files(spark, str(nested_dir)).count() == 30

    stages = []
    monkeypatch.setattr(
        listing, "materialize", lambda df: stages.append(materialize(df)) or stages[-1]
    )
    list_files(spark, str(nested_dir), nested=True)
    *n_list_tasks, n_stat_tasks = [
        df.select(spark_partition_id()).distinct().count() for df in stages
    ]
    assert (
        len(n_list_tasks) == 4
        and n_list_tasks[0] == 1
        and min(*n_list_tasks[1:], n_stat_tasks) > 2
    )


def test_flat_directory_listing_fetches_modification_times_in_parallel(
    spark, tmp_path, monkeypatch
):
    for i in range(60):
        write(tmp_path / f"{i}.txt", "word", i)
    (tmp_path / "linked.txt").symlink_to(tmp_path / "7.txt")
    (tmp_path / "dangling.txt").symlink_to(tmp_path / "absent")
    os.mkfifo(tmp_path / "pipe.txt")
    stages = []

    def materialize_and_delete_file(df):
        stages.append(materialize(df))
        (tmp_path / "0.txt").unlink(missing_ok=True)
        return stages[-1]

    monkeypatch.setattr(listing, "materialize", materialize_and_delete_file)
    files_df = list_files(spark, str(tmp_path))
    assert stages[0].agg(count("*"), count("modified_at")).first() == (61, 0)
    assert files_df.select(spark_partition_id()).distinct().count() > 2
    expected_minutes = {f"{i}.txt": i for i in range(1, 60)} | {"linked.txt": 7}
    actual_mtimes = dict(
        files_df.select("file_name", unix_seconds("modified_at")).collect()
    )
    assert actual_mtimes == {
        name: at(minute).timestamp() for name, minute in expected_minutes.items()
    }
