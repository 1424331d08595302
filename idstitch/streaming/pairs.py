"""Streaming jobs over arriving observations and upload lines.

Each job reads a file stream, processes micro-batches with ``foreachBatch``
and writes one folder per batch id into its output tables. A batch re-run
after a failure overwrites its own folder, and the stream's checkpoint
records progress, so a restart neither loses nor repeats rows. Running
aggregates keep their state in Spark's state store (inside the
checkpoint), so it survives a restart too.

Readers of these tables take the union of the batch folders (and, for
upserted summaries, the latest row per key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idstitch.functions.columns import asc_nulls_last
from idstitch.operators import components as cc
from idstitch.operators.numbering import dense_number
from idstitch.operators import prepare
from idstitch.plans import pipeline
from idstitch.sources import store, uploads
from idstitch.sources.pairs import LABELLED_PAIR_SCHEMA, UPLOAD_LINE_SCHEMA

PAIR_KEY = ["observed_at", "node_1", "type_1", "node_2", "type_2", "edge_source", "expected_group"]


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder (or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for streaming a single-file table."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id:012d}"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of a table's batch folders (optionally only batches before ``before``)."""
    if not store.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(table)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key of an upserted summary (largest batch wins)."""
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = F.max(F.struct(F.col("batch"), *[F.col(c) for c in values])).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def read_upserts(spark: SparkSession, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    if not store.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(table)
    return latest_per_key(df, keys).select(*schema.fieldNames())


# --- pairs to store --------------------------------------------------------------


def stream_pairs_to_store(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each distinct complete observation once; incomplete rows go to quarantine.

    Complete means ``observed_at``, ``node_1`` and ``node_2`` are present.
    Each batch keeps the rows not already stored by earlier batches (a
    NULL-safe anti-join on all seven columns).
    """
    spark = stream.sparkSession
    store_path, quarantine_path = f"{out_dir}/pairs", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        complete = F.col("observed_at").isNotNull() & F.col("node_1").isNotNull() & F.col("node_2").isNotNull()
        _write_batch(batch.where(~complete), quarantine_path, batch_id)
        earlier = read_batches(spark, store_path, LABELLED_PAIR_SCHEMA, before=batch_id)
        fresh = batch.where(complete).dropDuplicates(PAIR_KEY)
        cond = [fresh[c].eqNullSafe(earlier[c]) for c in PAIR_KEY]
        _write_batch(fresh.join(earlier, cond, "left_anti"), store_path, batch_id)

    run_batches(stream, handle, checkpoint)


# --- running identifier summary ------------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("n_ends", T.LongType()),
    ]
)


def _stream_ends(stream: DataFrame) -> DataFrame:
    arr = F.array(
        F.struct(F.col("observed_at"), F.col("node_1").alias("value"), F.col("type_1").alias("type")),
        F.struct(F.col("observed_at"), F.col("node_2").alias("value"), F.col("type_2").alias("type")),
    )
    return stream.select(F.inline(arr)).where(F.col("value").isNotNull())


def _upsert_sink(table: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    return handle


def stream_identifier_first_seen(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running first/last sighting and end count per identifier (upserted each batch).

    A streaming aggregation in update mode: each batch emits the keys it
    changed with their full running values; late rows still lower
    ``first_seen`` because no watermark discards them.
    """
    summary = _stream_ends(stream).groupBy("value", "type").agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("n_ends"),
    )
    query = (
        summary.writeStream.outputMode("update")
        .foreachBatch(_upsert_sink(f"{out_dir}/summary"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("edge_source", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def hour_start(ts: str | F.Column) -> F.Column:
    """Truncate a ``timestamp_ntz`` to its hour without going through a time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))
    return c - past


def stream_hourly_pair_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running sightings per hour and source; every row counts in its own hour."""
    counts = (
        stream.where(F.col("observed_at").isNotNull())
        .groupBy(hour_start("observed_at").alias("window_start"), "edge_source")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_sink(f"{out_dir}/hourly"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- hub alerts ------------------------------------------------------------------

PARTNER_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("n_new", T.LongType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("n_partners", T.LongType()),
    ]
)


def stream_hub_alerts(stream: DataFrame, out_dir: str, checkpoint: str, min_partners: int = 50) -> None:
    """Alert once when an identifier reaches ``min_partners`` distinct partners.

    Distinct (identifier, partner) pairs are de-duplicated by the stream's
    state store (keyed by the whole pair, so a hub's pairs spread over all
    partitions). Each batch adds its new pairs to per-identifier counts and
    alerts identifiers whose running count first reaches the limit.
    """
    spark = stream.sparkSession
    rows = stream.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull())
    arr = F.array(
        F.struct(F.col("node_1").alias("value"), F.col("type_1").alias("type"),
                 F.col("node_2").alias("p_value"), F.col("type_2").alias("p_type")),
        F.struct(F.col("node_2").alias("value"), F.col("type_2").alias("type"),
                 F.col("node_1").alias("p_value"), F.col("type_1").alias("p_type")),
    )
    pairs = rows.select(F.inline(arr)).where(
        ~((F.col("value") == F.col("p_value")) & F.col("type").eqNullSafe(F.col("p_type")))
    ).dropDuplicates(["value", "type", "p_value", "p_type"])
    counts_path, alerts_path = f"{out_dir}/partner_counts", f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("value", "type").agg(F.count(F.lit(1)).cast("long").alias("n_new"))
        _write_batch(new, counts_path, batch_id)
        touched = new.select("value", "type")
        totals = read_batches(spark, counts_path, PARTNER_COUNT_SCHEMA, before=batch_id + 1)
        cond = (totals["value"] == touched["value"]) & totals["type"].eqNullSafe(touched["type"])
        running = totals.join(touched, cond, "left_semi").groupBy("value", "type").agg(
            F.sum("n_new").cast("long").alias("n_partners")
        )
        earlier = read_batches(spark, alerts_path, ALERT_SCHEMA, before=batch_id)
        hit = running.where(F.col("n_partners") >= min_partners)
        fresh = hit.join(
            earlier, (hit["value"] == earlier["value"]) & hit["type"].eqNullSafe(earlier["type"]), "left_anti"
        )
        _write_batch(fresh, alerts_path, batch_id)

    query = (
        pairs.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hub_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerted identifiers with their partner count over the whole stream so far."""
    alerts = read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA).select("value", "type")
    totals = read_batches(spark, f"{out_dir}/partner_counts", PARTNER_COUNT_SCHEMA).groupBy("value", "type").agg(
        F.sum("n_new").cast("long").alias("n_partners")
    )
    cond = (alerts["value"] == totals["value"]) & alerts["type"].eqNullSafe(totals["type"])
    return alerts.join(totals, cond).select(alerts["value"], alerts["type"], "n_partners")


# --- upload quarantine -------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())]
)


def stream_upload_quarantine(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Route every invalid upload line to the quarantine table with its reason.

    Each batch writes its rejected lines and the deliveries it saw. Which
    delivery of a file is the first is settled when the table is read
    (``quarantined_lines``), so deliveries may arrive in any order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = uploads.classify_lines(batch.dropDuplicates(["file_name", "line_no", "loaded_at"]))
        _write_batch(uploads.rejected_rows(classified), f"{out_dir}/quarantine", batch_id)
        _write_batch(batch.select("file_name", "loaded_at").distinct(), f"{out_dir}/deliveries", batch_id)

    run_batches(stream, handle, checkpoint)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of each file's earliest delivery, each line once."""
    rejected = read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).distinct()
    first = read_batches(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA).groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    return rejected.join(first, ["file_name", "loaded_at"]).select("file_name", "line_no", "loaded_at", "reason")


# --- incremental groups ----------------------------------------------------------

VALUE_GROUP_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("group_id", T.LongType())]
)
IDENTIFIER_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("type", T.StringType())]
)


def _state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The value->group state published by the latest batch before ``batch_id``."""
    done = []
    for name in store.list_names(spark, root):
        if name.startswith("batch="):
            b = int(name.split("=", 1)[1])
            if b < batch_id and store.current_version(spark, f"{root}/{name}"):
                done.append(b)
    if not done:
        return spark.createDataFrame([], VALUE_GROUP_SCHEMA)
    return store.read_table(spark, f"{root}/batch={max(done):012d}")


def stream_incremental_groups(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep value-alone identity groups current as pairs arrive (no window, no flagging).

    Under value-alone matching all identifiers sharing a value have the
    same links, so groups are components over values. A batch looks up the
    current group of each value it mentions, joins the groups its pairs
    link (a components run over group numbers only), gives new values new
    numbers after the current largest, and publishes the new value->group
    state under its batch id. Only the batch's pairs enter the graph work;
    the stored state is relabelled with one join.
    """
    spark = stream.sparkSession
    state_root, ids_table = f"{out_dir}/value_groups", f"{out_dir}/identifiers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ends = batch.select(
            F.inline(F.array(
                F.struct(F.col("node_1").alias("value"), F.col("type_1").alias("type")),
                F.struct(F.col("node_2").alias("value"), F.col("type_2").alias("type")),
            ))
        ).where(F.col("value").isNotNull()).distinct()
        known_ids = read_batches(spark, ids_table, IDENTIFIER_SCHEMA, before=batch_id)
        cond = (ends["value"] == known_ids["value"]) & ends["type"].eqNullSafe(known_ids["type"])
        _write_batch(ends.join(known_ids, cond, "left_anti"), ids_table, batch_id)

        state = _state_before(spark, state_root, batch_id).transform(store.as_files)
        pairs = batch.where(F.col("node_1").isNotNull() & F.col("node_2").isNotNull()).select(
            "node_1", "node_2"
        ).distinct()
        values = pairs.select(F.explode(F.array("node_1", "node_2")).alias("value")).distinct()
        fresh = values.join(state, "value", "left_anti")
        top = state.agg(F.max("group_id")).collect()[0][0] or 0
        fresh = dense_number(fresh, asc_nulls_last("value"), "group_id", offset=int(top)).select("value", "group_id")
        current = state.join(values, "value", "left_semi").unionByName(fresh)
        g1 = current.select(F.col("value").alias("node_1"), F.col("group_id").alias("a"))
        g2 = current.select(F.col("value").alias("node_2"), F.col("group_id").alias("b"))
        links = pairs.join(g1, "node_1").join(g2, "node_2").select("a", "b").distinct()
        nodes = current.select(F.col("group_id").alias("node")).distinct()
        merged = cc.component_labels(links, nodes)
        relabel = merged.where(F.col("node") != F.col("label"))
        new_state = (
            state.unionByName(fresh)
            .join(relabel, F.col("group_id") == F.col("node"), "left")
            .select("value", F.coalesce(F.col("label"), F.col("group_id")).alias("group_id"))
        )
        store.publish(new_state, f"{state_root}/batch={batch_id:012d}")

    run_batches(stream, handle, checkpoint)


def incremental_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(group_id, value, type)`` for every identifier whose value is linked."""
    state = _state_before(spark, f"{out_dir}/value_groups", 1 << 62)
    ids = read_batches(spark, f"{out_dir}/identifiers", IDENTIFIER_SCHEMA).distinct()
    return ids.join(state, "value").select("group_id", "value", "type")


# --- windowed resolution ---------------------------------------------------------


def stream_windowed_resolution(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    window_days: int = 720,
    as_of: dt.date | str | None = None,
    z_threshold: float | None = 3.0,
    match_on: str = "value",
) -> None:
    """Keep groups current over a sliding window as pairs stream in.

    Each batch appends its observations to a stored pair table partitioned
    by day, then re-resolves the window from the stored observations (the
    day predicate prunes partitions). Scores are global and edges expire,
    so groups can split as well as merge; a merge-only update could not
    reproduce a full run, a recomputation over the window does.
    ``as_of=None`` ends the window at the latest stored day.
    """
    spark = stream.sparkSession
    pairs_table = f"{out_dir}/pairs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("observed_at").isNotNull()).withColumn("day", F.to_date("observed_at"))
        rows.write.mode("overwrite").partitionBy("day").parquet(_batch_path(pairs_table, batch_id))
        stored = spark.read.schema(
            T.StructType(LABELLED_PAIR_SCHEMA.fields + [T.StructField("batch", T.LongType()),
                                                        T.StructField("day", T.DateType())])
        ).parquet(pairs_table).where(F.col("batch") <= batch_id)
        end = as_of
        if end is None:
            end = stored.agg(F.max("day")).collect()[0][0]
        if end is None:
            return
        cutoff = prepare.lookback_cutoff(end, window_days)
        stored = stored.where(F.col("day") >= F.lit(cutoff.isoformat()).cast("date"))
        res = pipeline.run_resolution(
            stored, window_days=window_days, as_of=end, z_threshold=z_threshold, match_on=match_on,
            first_sightings=False,
        )
        store.publish(res.groups, f"{out_dir}/groups")

    run_batches(stream, handle, checkpoint)


def windowed_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_table(spark, f"{out_dir}/groups", pipeline.GROUPS_SCHEMA)


# --- live tagging ----------------------------------------------------------------

TAG_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("group_1", T.LongType()),
        T.StructField("group_2", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def tag_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The group of both ends of each sighting, and what the sighting would do to them.

    ``groups`` has one ``group_id`` per ``value``. ``status`` is ``incomplete``
    (an end is NULL), ``same`` (one group), ``joins`` (two groups), ``extends``
    (one end is new) or ``new`` (both are).
    """
    first = groups.select(F.col("value").alias("node_1"), F.col("group_id").alias("group_1"))
    second = groups.select(F.col("value").alias("node_2"), F.col("group_id").alias("group_2"))
    g1, g2 = F.col("group_1"), F.col("group_2")
    status = (
        F.when(F.col("node_1").isNull() | F.col("node_2").isNull(), "incomplete")
        .when(g1 == g2, "same")
        .when(g1.isNotNull() & g2.isNotNull(), "joins")
        .when(g1.isNotNull() | g2.isNotNull(), "extends")
        .otherwise("new")
    )
    return pairs.join(first, "node_1", "left").join(second, "node_2", "left").select(
        "arrival_id", g1, g2, status.alias("status")
    )


def stream_tag_pairs(stream: DataFrame, groups: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each arriving sighting with its tags (see ``tag_pairs``) to ``<out_dir>/tagged``."""
    run_batches(stream, lambda batch, k: _write_batch(tag_pairs(batch, groups), f"{out_dir}/tagged", k), checkpoint)


def tagged_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/tagged", TAG_SCHEMA)
