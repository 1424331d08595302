"""The training-data operators applied to the tables of a folder.

Each job takes ``(spark, folder)`` and returns one DataFrame over the whole
table. A table's ids are integers; its texts are never shortened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idstitch.llm import (
    contamination, language, licenses, packing, perplexity, search, sharding, simhash, toxicity, warc,
)
from idstitch.llm.common import crc32_of_id, read_table
from idstitch.sources.store import work_dir

#: Documents whose id's CRC-32 has this remainder are kept out of training: (divisor, remainder).
LANGUAGE_HELD_OUT = (4, 2)
TOXICITY_HELD_OUT = (5, 0)
PERPLEXITY_HELD_OUT = (10, 0)


def _held_out(fold: tuple[int, int]):
    return F.pmod(crc32_of_id("doc_id"), F.lit(fold[0])) == fold[1]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards that have the corpus's mixture of sources."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave_shards(rows, "source", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Language model of the documents that aren't held out."""
    return language.fit_language_model(docs.where(~_held_out(LANGUAGE_HELD_OUT)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = read_table(spark, folder, "documents")
    found = language.language_of(docs, language_model(docs))
    return docs.select("doc_id", _held_out(LANGUAGE_HELD_OUT).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints differ in 3 bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item in common runs of 5 words or more."""
    return contamination.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector with all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.quantized(F.col("embedding")).alias("vector")
    )
    return search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model of the labelled documents that aren't held out."""
    known = labels.where(~_held_out(TOXICITY_HELD_OUT) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return toxicity.fit_toxicity_model(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document from its text."""
    docs = read_table(spark, folder, "documents")
    score = toxicity.toxicity_of(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", _held_out(TOXICITY_HELD_OUT).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and list what the archives hold."""
    path = work_dir(spark, "archives")
    warc.write_pages(read_table(spark, folder, "pages"), path)
    records = warc.read_warc(spark, path, payload=False, verify=True)
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens beside related ones."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model of those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = perplexity.score_texts(docs, ~_held_out(PERPLEXITY_HELD_OUT))
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
