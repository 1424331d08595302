"""Stored tables and state keep their place, so later calls and sessions find them."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from idstitch import jobs
from idstitch.sources import store


def test_place_is_the_same_in_every_session(spark, sf0001):
    first = spark.sparkContext.getCheckpointDir()
    here = store.job_dir(spark, "groups", sf0001)
    spark.sparkContext.setCheckpointDir(first.rsplit("/", 1)[0])  # what a new session does
    assert spark.sparkContext.getCheckpointDir() != first
    assert store.job_dir(spark, "groups", f"{sf0001}/") == here
    assert store.job_dir(spark, "groups", f"{sf0001}-other") != here


def _grow(spark, source, target, first, then):
    """Yield once with some rows of ``source`` as the table ``target``, once with more of them as a second file."""
    rows = spark.read.parquet(source)
    for part in (first, then):
        rows.where(part).coalesce(1).write.mode("append").parquet(target)
        yield


def test_changed_pairs_replace_the_groups_table(spark, sf0001, scratch):
    places = set()
    for _ in _grow(spark, f"{sf0001}/id_pairs.parquet", f"{scratch}/id_pairs.parquet", "type_2 = 'email'", "type_2 != 'email'"):
        found = jobs.publish_identity_lookup(spark, scratch).collect()
        places.add(store.job_dir(spark, "identity-lookup", scratch))
    assert len(places) == 1
    assert len(store.read_table(spark, places.pop()).collect()) == len(found)


def test_redelivered_and_new_uploads(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/pair_uploads.parquet")
    lines.write.parquet(f"{scratch}/pair_uploads.parquet")
    first = jobs.ingest_pair_uploads(spark, scratch).collect()
    again = lines.withColumn("loaded_at", F.expr("loaded_at + interval 9 days"))
    again.write.mode("append").parquet(f"{scratch}/pair_uploads.parquet")
    assert sorted(map(str, jobs.ingest_pair_uploads(spark, scratch).collect())) == sorted(map(str, first))
    again.withColumn("file_name", F.concat(F.lit("new-"), "file_name")).write.mode("append").parquet(f"{scratch}/pair_uploads.parquet")
    assert jobs.ingest_pair_uploads(spark, scratch).count() == 2 * len(first)


def test_a_stream_goes_on_with_new_files(spark, sf0001, scratch):
    for _ in _grow(spark, f"{sf0001}/id_pairs.parquet", f"{scratch}/id_pairs.parquet", "edge_source = 'web'", "edge_source != 'web'"):
        found = jobs.stream_identifier_first_seen(spark, scratch).collect()
    spark.read.parquet(f"{scratch}/id_pairs.parquet").write.parquet(f"{scratch}/whole/id_pairs.parquet")
    assert sorted(map(str, found)) == sorted(map(str, jobs.stream_identifier_first_seen(spark, f"{scratch}/whole").collect()))


def test_uploads_load_once_and_stay_in_the_result(spark, sf0001):
    first = jobs.ingest_pair_uploads(spark, sf0001).collect()
    again = jobs.ingest_pair_uploads(spark, sf0001).collect()
    assert first and sorted(map(str, again)) == sorted(map(str, first))


def test_hub_alerts_are_not_repeated_by_a_restart(spark, sf0001):
    first = jobs.stream_hub_alerts(spark, sf0001).collect()
    again = jobs.stream_hub_alerts(spark, sf0001).collect()
    assert first and sorted(map(str, again)) == sorted(map(str, first))


def test_written_steps_leave_no_shuffles(spark):
    """A long job would otherwise hold the shuffles of all its steps on disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        blocks = disk.getAllBlocks()
        return {name for name in (blocks.apply(i).toString() for i in range(blocks.size())) if name.startswith("shuffle")}

    before = shuffles()
    found = store.as_files(spark.range(1_000).groupBy((F.col("id") % 100).alias("k")).count())
    store.publish(found.groupBy("count").agg(F.max("k")), store.work_dir(spark, "test"))
    for _ in range(50):  # they are removed in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
    assert found.count() == 100
