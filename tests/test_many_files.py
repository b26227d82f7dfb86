"""Tests that ingesting many small landing files does not create a directory or task per file."""

from unittest import mock

import pytest
from pyspark import TaskContext

from chainwright.catalog import JOBS
from chainwright.sources import landing
from tests.awkward_feed import write_tables
from tests.helpers import (
    assert_same_rows,
    csv_text,
    make_landing_file,
    make_quote,
    settings,
    stated,
)

FILE_COUNT = 300


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    files = [
        make_landing_file(index, csv_text([make_quote()]))
        for index in range(FILE_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("many"), landing_files=files)


@pytest.fixture
def untuned(spark):
    """Yield the session with Spark's default small-file settings and check that they are left unchanged."""
    keys = (
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    with settings(
        spark, dict.fromkeys([*keys, "spark.sql.files.minPartitionNum"], "1")
    ):
        for key in keys:
            spark.conf.unset(key)
        yield spark
        assert [spark.conf.get(key, None) for key in keys] == [None, None]


def test_deliveries_unpack_to_one_file_each_and_are_scanned_in_one_task(
    untuned, feed, tmp_path
):
    landing_dir = landing.unpack_deliveries(
        landing.read_deliveries(untuned, feed), str(tmp_path)
    )
    assert [entry.is_file() for entry in tmp_path.glob("*/shard=*/*")] == [
        True
    ] * FILE_COUNT

    with landing.judged_lines(
        *landing.scan_folder(untuned, landing_dir)
    ) as validated_df:
        partition_ids = validated_df.selectExpr("shiftright(place, 33)").distinct()
        assert (validated_df.count(), partition_ids.count()) == (FILE_COUNT, 1)


def test_hadoop_filesystem_fallback_returns_the_same_quotes(spark, awkward_dir):
    with mock.patch.object(landing, "mounted_path", return_value=None):
        accepted_df = JOBS["landing_csv_scan"](spark, awkward_dir)
    assert_same_rows(accepted_df, stated(awkward_dir, "landing_csv_scan"))


def test_stream_does_not_launch_a_task_per_file(untuned, feed, tmp_path):
    sc = untuned.sparkContext
    tracker = untuned.sparkContext.statusTracker()

    def get_next_stage_id() -> int:
        return sc.range(1, numSlices=1).map(lambda _: TaskContext.get().stageId()).sum()

    first_stage_id = get_next_stage_id()
    assert (
        JOBS["stream_landing_transform"](untuned, feed, str(tmp_path)).count()
        == FILE_COUNT
    )
    stages = filter(
        None, map(tracker.getStageInfo, range(first_stage_id, get_next_stage_id()))
    )
    assert max(stage.numTasks for stage in stages) < FILE_COUNT
