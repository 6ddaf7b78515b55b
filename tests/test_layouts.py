"""Results do not depend on how a table is laid out in files and partitions."""

from __future__ import annotations

import pytest
from conftest import as_multiset

from crashlens.plans import feed, models, streams, tables
from crashlens.session import new_work_dir


@pytest.fixture(scope="module")
def folder_feed(spark, tmp_path_factory, request):
    """A data folder whose feed is a folder of part files."""
    source = request.getfixturevalue("small_dir")
    root = tmp_path_factory.mktemp("layout")
    spark.read.parquet(f"{source}/accident_feed.parquet").repartition(3).write.parquet(str(root / "accident_feed.parquet"))
    return str(root)


def test_a_stored_feed_streams_as_file_and_as_folder(spark, small_dir, folder_feed):
    one, several = (streams.ingest_accident_feed(spark, d) for d in (small_dir, folder_feed))
    assert one.count() > 0 and as_multiset(one.collect()) == as_multiset(several.collect())


def test_sample_and_split_do_not_move_with_partitions(spark, small_dir):
    def drawn():
        return (as_multiset(models.sample_training_rows(spark, small_dir, fraction=0.3).collect()),
                as_multiset(models.split_train_test(spark, small_dir).collect()))

    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert drawn() == whole and len(whole[0]) > 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_checkpoint_folder_keeps_its_length(spark):
    assert len({len(new_work_dir(spark, "x")) for _ in range(150)}) == 1


def test_written_results_are_returned(spark, small_dir):
    assert streams.publish_accident_records(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/accidents.parquet").count()
    for written in (feed.reject_malformed_records(spark, small_dir), tables.upsert_top_cities_table(spark, small_dir)):
        assert written.inputFiles()
