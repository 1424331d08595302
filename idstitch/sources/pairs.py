"""Pair observations: reading, standardising and publishing them.

An observation is two typed identifiers seen together at a time by a source
system. Identifier text is kept exactly as received: digits stay text
(``007`` is not ``7``), and no trimming, case folding or Unicode
normalisation happens anywhere in matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idstitch.functions.columns import parse_pair_time
from idstitch.sources import store

PAIR_COLUMNS = ["observed_at", "node_1", "type_1", "node_2", "type_2", "edge_source"]

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("node_1", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("node_2", T.StringType()),
        T.StructField("type_2", T.StringType()),
        T.StructField("edge_source", T.StringType()),
    ]
)

LABELLED_PAIR_SCHEMA = T.StructType(
    PAIR_SCHEMA.fields + [T.StructField("expected_group", T.StringType())]
)

# Sightings as a live feed delivers them.
LIVE_PAIR_SCHEMA = T.StructType(
    [T.StructField("arrival_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())] + PAIR_SCHEMA.fields
)

# Text columns of an uploaded pair file, in the order of its header line.
UPLOAD_TEXT_COLUMNS = ["timestamp", "node_1", "type_1", "node_2", "type_2", "edge_source", "group"]

UPLOAD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in UPLOAD_TEXT_COLUMNS]
)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV pair files with a header into typed observations.

    Every field is read as text (no inference, which would turn ``007`` into
    ``7``); the optional ``group`` column becomes ``expected_group``.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if "group" not in raw.columns:
        raw = raw.withColumn("group", F.lit(None).cast("string"))
    return type_pair_lines(raw.select(*UPLOAD_TEXT_COLUMNS))


def load_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV pair files with a header and keep every record, broken ones too.

    Files lie in folders ``file_name=<name>/loaded_at=<time>`` below ``path``.
    Fields keep their exact text, line breaks inside quotes included; an empty
    field is NULL. A record without exactly the seven fields has only its file,
    its time of loading and ``broken_text``, the record as written. A file is
    read by one task, as its quotes decide where records end.
    """
    fields = [T.StructField(c, T.StringType()) for c in [*UPLOAD_TEXT_COLUMNS, "broken_text", "file_name", "loaded_at"]]
    raw = spark.read.schema(T.StructType(fields)).csv(
        path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', mode="PERMISSIVE",
        columnNameOfCorruptRecord="broken_text",
    )
    whole = F.col("broken_text").isNull()
    typed = type_pair_lines(raw.withColumns({c: F.when(whole, F.col(c)) for c in UPLOAD_TEXT_COLUMNS}))
    return typed.select(
        "file_name", F.col("loaded_at").cast("timestamp_ntz"), *LABELLED_PAIR_SCHEMA.names, "broken_text"
    )


def type_pair_lines(lines: DataFrame) -> DataFrame:
    """Type raw pair lines: parse the time, keep every text field exactly.

    Nothing is validated or dropped; a time in any other layout, padded, or
    naming an impossible date gives a NULL ``observed_at``. Columns other
    than the pair fields (file name, line number, ...) are carried in front.
    """
    carried = [c for c in lines.columns if c not in UPLOAD_TEXT_COLUMNS]
    return lines.select(
        *carried,
        parse_pair_time("timestamp").alias("observed_at"),
        *[F.col(c).cast("string") for c in PAIR_COLUMNS[1:]],
        F.col("group").cast("string").alias("expected_group"),
    )


def normalize_pairs(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Bring a table to the fixed six-column pair schema without cleaning.

    ``columns`` maps our column names to the caller's, e.g.
    ``{"observed_at": "timestamp"}``. Values are cast to text; NULLs stay
    NULL; no trimming or case folding.
    """
    names = {c: c for c in PAIR_COLUMNS}
    names.update(columns or {})
    return df.select(
        F.col(names["observed_at"]).cast("timestamp_ntz").alias("observed_at"),
        *[F.col(names[c]).cast("string").alias(c) for c in PAIR_COLUMNS[1:]],
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a stored table replaced in full, and read it back.

    The new version becomes visible only after it is completely written, so
    a failed write leaves the previous version readable.
    """
    store.publish(df, path)
    return store.read_table(df.sparkSession, path)
