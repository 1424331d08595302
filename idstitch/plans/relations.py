"""The full build: a run's tables under fixed names of the session's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idstitch.plans.pipeline import write_resolution
from idstitch.sources import store
from idstitch.sources.pairs import PAIR_SCHEMA

#: The view of the standardised pairs.
PAIRS_VIEW = "id_edges"

#: Catalog name of each table that a run stores.
TABLES = {
    "id_dictionary": "dictionary",
    "int_encoded_ids": "encoded_edges",
    "main_edges_table": "edges",
    "resolved_groups": "groups",
}


def build_relations(spark: SparkSession, pairs_path: str, run_dir: str, **params) -> DataFrame:
    """Publish the pairs as a view and replace the four tables of a resolution run.

    ``pairs_path`` is a Parquet table; ``params`` are those of
    ``run_resolution``. The names lie in the session's current database. Each
    table is written below ``run_dir`` and its name is then pointed at the new
    version, so readers never see a half written table. The groups are stored
    sorted. Returns ``(relation, kind, n_rows)``.
    """
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in PAIR_SCHEMA)
    spark.sql(f"CREATE OR REPLACE VIEW {PAIRS_VIEW} AS SELECT {columns} FROM parquet.`{pairs_path}`")
    write_resolution(spark.table(PAIRS_VIEW), run_dir, ordered=True, **params)
    for name, table in TABLES.items():
        live = f"{run_dir}/{table}/{store.current_version(spark, f'{run_dir}/{table}')}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{live}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{live}'")
        spark.catalog.refreshTable(name)
    kinds = {PAIRS_VIEW: "view"} | dict.fromkeys(TABLES, "table")
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "n_rows"
        )
        for name, kind in kinds.items()
    ])
