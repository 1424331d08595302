"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idstitch.sources.store import work_dir

#: Range of ``spread``: the hash is used as a number from 0 to this.
_SPREAD = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` into the cluster's shared folder and read it back.

    ``codec`` is the Parquet compression, by default the session's.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and values such as row ids stay what they were when written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_of_id(id_col: str | Column) -> Column:
    """CRC-32 of an id written as text; splits rows into fixed folds."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary"))


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The choice depends on the keys alone, so every run samples the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(_SPREAD * rows / total)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SPREAD)) < share)
