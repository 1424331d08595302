"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; its
result is written as Parquet and read again as the next stage's ``docs``. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idstitch.llm import contamination, jobs, language, packing, simhash, toxicity
from idstitch.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5."""
    model = jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_of(docs, model) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Predict every document's language and keep those where it can be told.

    Left out are texts whose prediction is ``und``, as they have no letters, and
    texts that are mostly in letters which no document of a known language has.
    If no document has a known language, all texts with letters stay.
    """
    model = jobs.language_model(docs)
    told = language.is_covered(docs, model)
    if model.languages:
        told &= language.language_of(docs, model)["lang_pred"] != language.UNDETERMINED
    return docs.where(told)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return contamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
