import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from argumark.sources.loads import append_load, read_latest_loads, read_loads
from argumark.sources.storage import Storage
from tests.execution import count_jobs, find_plan_operators
from tests.samples import frame

ID_SCHEMA = "id bigint"


def test_appended_loads_are_readable_by_spark_and_pyarrow(spark, output):
    assert read_loads(output, ID_SCHEMA).collect() == []
    first_load_id, _, last_load_id = (
        append_load(spark.range(*bounds), output) for bounds in ((0, 2), (0, 0), (1, 2))
    )
    expected = [(0, first_load_id), (1, first_load_id), (1, last_load_id)]
    assert (
        sorted(read_loads(output).collect())
        == sorted(read_loads(output, ID_SCHEMA).collect())
        == expected
    )
    assert (
        sorted(zip(*pq.read_table(output.path).to_pydict().values(), strict=True))
        == expected
    )


def test_latest_load_replaces_all_rows_for_key(spark, output):
    for rows in (
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (1, "e"), (None, "f")],
    ):
        append_load(frame(spark, "id bigint, text string", rows), output)
    latest_rows = read_latest_loads(output, "id").orderBy("text").collect()
    assert latest_rows == [(2, "c"), (1, "e"), (1, "e"), (None, "f")]


def test_load_with_failed_task_commits_no_rows(spark, output):
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7, "stopped for the test").isNull()
    )
    with pytest.raises(PySparkException, match="stopped for the test"):
        append_load(failing_df, output)
    assert read_loads(output, ID_SCHEMA).collect() == []
    load_id = append_load(spark.range(1), output)
    assert read_loads(output).collect() == [(0, load_id)]


def test_many_loads_use_parallel_listing_and_partition_pruning(
    spark, output, monkeypatch
):
    existing_loads = pa.table(
        {"id": range(200), "load_id": [f"20200101-000000-{i:06}" for i in range(200)]}
    )
    pq.write_to_dataset(existing_loads, output.path, ["load_id"])
    exists_calls = []
    monkeypatch.setattr(
        Storage, "exists", lambda self, path: not exists_calls.append(path)
    )
    monkeypatch.delattr(Storage, "names")

    load_id = append_load(spark.range(200, 201, numPartitions=1), output)
    dfs = []
    assert count_jobs(spark, lambda: dfs.append(read_loads(output, ID_SCHEMA))) == 1
    assert (dfs[0].count(), exists_calls) == (201, [output.path])
    latest_df = dfs[0].filter(col("load_id") == load_id)
    assert latest_df.collect() == [(200, load_id)]
    assert [
        scan.metrics().apply("numFiles").value()
        for scan in find_plan_operators(latest_df, "Scan")
    ] == [1]
