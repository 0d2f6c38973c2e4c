"""Prepare a corpus for training: from raw documents to packed token files.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
stored tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark_passages
from ledgerloom.llm.jaccard_join import ngram_jaccard_join
from ledgerloom.llm.language_id import UNKNOWN, identify_languages, train_language_model
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.queries import END_ID, held_out, mixing_weights, source_domain, tokenizer_file
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_table

#: Documents whose language is less certain than this are dropped.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the model knows."""
    model = train_language_model(docs.where(~held_out()))
    found = identify_languages(docs, model, language="_language", score="_score")
    return found.where((F.col("_language") != UNKNOWN) & (F.col("_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, the same for rows that repeat an id with its text; ids may repeat with other texts or be null."""
    return docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly the same wording, keep the one with the smallest id, and of its repeated rows keep one."""
    rows = with_key(docs)
    kept = ngram_jaccard_join(rows, id_column="_key").where("component_id = _key").select("_key").distinct()
    return rows.dropDuplicates(["_key"]).join(kept, "_key").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_key(docs)
    leaks = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), id_column="_key").select("_key").distinct()
    return rows.join(leaks, "_key", "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the target weights ask for; a document chosen in several epochs appears as often."""
    rows = with_key(docs)
    chosen = mix_sources(rows, mixing_weights(), domain=source_domain(), id_column="_key")
    epochs = chosen.groupBy("_key").agg(F.collect_set("epoch").alias("_epochs"))
    return rows.join(epochs, "_key").withColumn("_epoch", F.explode("_epochs")).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed token files and list every document's ids from them."""
    return read_token_files(write_token_files(docs, scratch_path(spark, "corpus"), tokenizer_file(), END_ID))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
