"""Corpus jobs over stored tables: ``(spark, root) -> DataFrame``, where ``root`` holds ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_benchmark_passages
from ledgerloom.llm.jaccard_join import ngram_jaccard_join
from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.main_text import extract_main_text
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.neighbour_search import nearest_neighbours
from ledgerloom.llm.ngram_scoring import score_by_cross_entropy
from ledgerloom.llm.pivot_index import top_inner_products
from ledgerloom.llm.secret_scan import certain_label, find_candidates, frequent_words, scan_secrets, train_secret_forest
from ledgerloom.llm.separator_scan import count_document_tokens, write_flat_files
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.whitening import fit_whitening, identity_error, whiten
from ledgerloom.session import checkpoint_root, scratch_path
from ledgerloom.sources.tables import read_table

END_ID = 0
#: Target weights of domains, and of languages within every domain.
DOMAIN_WEIGHTS = {"web": 2.0, "forums": 1.0, "books": 1.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never used for training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def source_domain() -> Column:
    """The domain of a source, by its number: every fourth is a forum, every fourth a book publisher, the rest web sites."""
    number = F.try_to_number(F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1), F.lit("999999999"))
    return F.when(number % 4 == 2, "forums").when(number % 4 == 3, "books").otherwise("web")


def mixing_weights() -> dict[tuple, float]:
    """Weights of the source tree's nodes."""
    return {(d,): w for d, w in DOMAIN_WEIGHTS.items()} | {
        (d, language): w for d in DOMAIN_WEIGHTS for language, w in LANGUAGE_WEIGHTS.items()}


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network trained on documents that aren't held out."""
    documents = read_table(spark, root, "documents")
    model = train_language_model(documents.where(~held_out()))
    return identify_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents with nearly the same wording."""
    return ngram_jaccard_join(read_table(spark, root, "documents"))


def documents_by_target_weights(spark: SparkSession, root: str) -> DataFrame:
    """Half of the corpus's words, dealt to domains, languages and sources by target weights."""
    return mix_sources(read_table(spark, root, "documents"), mixing_weights(), domain=source_domain())


def token_ids_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as packed token-id files and list every document's ids from them."""
    files = write_token_files(read_table(spark, root, "documents"), scratch_path(spark, "token-ids"), tokenizer_file(), END_ID)
    return read_token_files(files)


def token_counts_of_flat_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as flat token files, then count every document's tokens from the files alone."""
    written = write_flat_files(read_table(spark, root, "documents"), scratch_path(spark, "flat-ids"), tokenizer_file())
    paths = [r.path for r in written.select("path").distinct().collect()]
    return count_document_tokens(spark, paths).join(written, ["path", "document"]).select("doc_id", "start", "n_tokens", "complete")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan all documents; certain findings of documents that aren't held out are labelled."""
    checkpoint_root(spark)
    documents = read_table(spark, root, "documents")
    dictionary = frequent_words(documents)
    candidates = find_candidates(documents).checkpoint()
    labelled = candidates.where(~held_out()).withColumn("label", certain_label())
    return scan_secrets(candidates, train_secret_forest(labelled, dictionary), dictionary)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector, on components in steps of 1/1024."""
    table = read_table(spark, root, "embeddings")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table.where(F.col("embedding").isNotNull() & fine).select("vec_id", steps.alias("v"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like those that were labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    return score_by_cross_entropy(read_table(spark, root, "documents"), good, tokenizer_file())


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's coordinates on the eight leading components, one row a component, with the fit's own error."""
    vectors = read_table(spark, root, "embeddings")
    fitted = fit_whitening(vectors)
    rows = whiten(vectors, fitted)
    if fitted is None:
        shares, n, error = [], 0, 0.0
    else:
        shares = [float(v / fitted.total_variance) if fitted.total_variance else 0.0 for v in fitted.variances]
        n, error = fitted.n, identity_error(rows, len(shares))
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return rows.select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def nearest_by_cosine(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
