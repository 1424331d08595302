"""Uploaded pair files: validation, quarantine and load-once bookkeeping.

An upload line is one line of a CSV pair file as a text reader returns it
(``file_name, line_no, loaded_at`` plus the text fields). A file may be
delivered again days later, and a loader retry may store a line twice with
the same ``loaded_at``; only the earliest delivery of a file counts and a
retried line counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idstitch.functions.columns import parse_pair_time
from idstitch.sources import store

REQUIRED_FIELDS = ["timestamp", "node_1", "type_1", "node_2", "type_2", "edge_source"]

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("node_1", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("node_2", T.StringType()),
        T.StructField("type_2", T.StringType()),
        T.StructField("edge_source", T.StringType()),
        T.StructField("expected_group", T.StringType()),
    ]
)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, retried copies counted once.

    The earliest ``loaded_at`` per file is aggregated and joined back (one
    row per file), rather than ranked in a window over a file's lines.
    """
    once = lines.dropDuplicates(["file_name", "line_no", "loaded_at"])
    first = once.groupBy("file_name").agg(F.min("loaded_at").alias("_first"))
    return once.join(first, (once["file_name"] == first["file_name"]) & (once["loaded_at"] == first["_first"])).select(
        once["*"]
    )


def rejection_reason(lines: DataFrame) -> F.Column:
    """``header``, ``missing_field``, ``bad_timestamp`` or NULL (accepted); first rule wins."""
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    parsed = parse_pair_time("timestamp", allow_t=True, strip=True)
    return (
        F.when(F.col("timestamp") == "timestamp", F.lit("header"))
        .when(missing, F.lit("missing_field"))
        .when(parsed.isNull(), F.lit("bad_timestamp"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``observed_at`` (parsed) and ``reason`` (NULL when the line is accepted)."""
    return lines.withColumn("reason", rejection_reason(lines)).withColumn(
        "observed_at", parse_pair_time("timestamp", allow_t=True, strip=True)
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "loaded_at", "observed_at", "node_1", "type_1", "node_2", "type_2",
        "edge_source", F.col("group").alias("expected_group"),
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "loaded_at", "reason"
    )


def ingest_uploads(lines: DataFrame, store_dir: str) -> DataFrame:
    """Load uploaded lines into the pair table, quarantine bad lines, load each file once.

    Files already recorded in ``<store_dir>/loaded_files`` are skipped, so a
    restart or a redelivery loads nothing twice. Each load writes the accepted
    and rejected lines as a new published batch, and records the files only
    after both are written. Returns the lines accepted by all loads so far.
    """
    spark = lines.sparkSession
    registry_path = f"{store_dir}/loaded_files"
    registry_schema = T.StructType([T.StructField("file_name", T.StringType())])
    loaded = store.read_table(spark, registry_path, registry_schema)
    fresh = first_deliveries(lines).join(loaded, "file_name", "left_anti")
    classified = classify_lines(fresh).transform(store.as_files)
    batch = f"load-{store.current_version(spark, registry_path) or 'initial'}"
    accepted = accepted_rows(classified)
    store.publish(accepted, f"{store_dir}/pairs/{batch}")
    store.publish(rejected_rows(classified), f"{store_dir}/quarantine/{batch}")
    files = classified.select("file_name").distinct().unionByName(loaded).distinct()
    store.publish(files, registry_path)
    loads = [f"{store_dir}/pairs/{name}" for name in store.list_names(spark, f"{store_dir}/pairs")]
    live = [f"{load}/{version}" for load in loads if (version := store.current_version(spark, load))]
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(*live)


def late_rows(accepted: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Accepted lines observed more than ``max_lag_days`` before loading, or after it."""
    micros = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("loaded_at"))
    lag = (micros / F.lit(86_400_000_000)).cast("long")
    return accepted.select(
        "file_name", "line_no", "loaded_at", "observed_at", lag.alias("lag_days")
    ).where((F.col("lag_days") > max_lag_days) | (F.col("observed_at") > F.col("loaded_at")))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether later deliveries equal the first.

    Each delivery's lines are joined to the first delivery's lines on
    ``(file_name, line_no)`` and compared field by field (NULLs equal);
    a file is identical when every delivery has the same line count and
    every line matches.
    """
    fields = ["timestamp", "node_1", "type_1", "node_2", "type_2", "edge_source", "group"]
    once = lines.dropDuplicates(["file_name", "line_no", "loaded_at"])
    per_delivery = once.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("n_deliveries") >= 2)
    multi = once.join(per_file.select("file_name", "first_loaded_at"), "file_name")
    first = multi.where(F.col("loaded_at") == F.col("first_loaded_at")).select(
        "file_name", "line_no", F.lit(True).alias("_in_first"), *[F.col(c).alias(f"_f_{c}") for c in fields]
    )
    later = multi.where(F.col("loaded_at") != F.col("first_loaded_at"))
    same = F.col("_in_first").isNotNull()
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    matched = later.join(first, ["file_name", "line_no"], "left").groupBy("file_name", "loaded_at").agg(
        F.count_if(same).alias("_matching"), F.count(F.lit(1)).alias("_n")
    )
    first_n = first.groupBy("file_name").agg(F.count(F.lit(1)).alias("_first_n"))
    verdict = matched.join(first_n, "file_name").groupBy("file_name").agg(
        F.bool_and((F.col("_matching") == F.col("_n")) & (F.col("_n") == F.col("_first_n"))).alias("identical")
    )
    n_lines = once.join(per_file.select("file_name"), "file_name").groupBy("file_name").agg(
        F.count_distinct("line_no").cast("long").alias("n_lines")
    )
    return per_file.join(n_lines, "file_name").join(verdict, "file_name").select(
        "file_name", "n_deliveries", "first_loaded_at", "last_loaded_at", "n_lines", "identical"
    )
