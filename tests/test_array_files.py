"""Test that Spark tasks write a complete JSON array file with rows in order."""

import json

import pytest
from duebook.sources.json_files import write_json_array
from tests.support import settings


def get_thread_bytes_written(spark):
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getThreadStatistics().getBytesWritten() for stats in fs_stats)


@pytest.mark.parametrize("count", [3_000, 1, 0])
def test_tasks_write_the_whole_file_in_order(spark, tmp_path, count):
    # Later part files are larger, which tests ordering because Spark would read the largest first.
    df = (
        spark.range(count)
        .selectExpr("id", "repeat('я', int(id / 10)) AS text")
        .repartition(3)
    )
    path = tmp_path / "rows.json"
    bytes_before = get_thread_bytes_written(spark)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_json_array(df, ["id"], {"id": "bigint", "text": "string"}, str(path))
    assert get_thread_bytes_written(spark) - bytes_before < 1_000
    expected = [{"id": row_id, "text": "я" * (row_id // 10)} for row_id in range(count)]
    assert json.loads(path.read_bytes()) == expected
    assert list(tmp_path.glob("[!.]*")) == [path]
