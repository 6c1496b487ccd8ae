"""Text processing queries that apply production settings to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, sha2, size

from reeltide.llm.bpe import Vocabulary, encode_documents, load_vocabulary
from reeltide.llm.decontamination import flag_contaminated
from reeltide.llm.documents import is_held_out
from reeltide.llm.html_extraction import extract_main_text
from reeltide.llm.language_id import fit_language_model, identify_languages
from reeltide.llm.line_dedup import dedup_lines
from reeltide.llm.partial_matching import fit_context_trie
from reeltide.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
)
from reeltide.llm.quality_rules import evaluate_documents
from reeltide.llm.simhash import find_near_duplicate_groups
from reeltide.llm.unigrams import fit_unigrams
from reeltide.llm.unit_scoring import score_documents
from reeltide.llm.url_filter import RULE_SCHEMA, evaluate_urls
from reeltide.sources.datasets import table_path
from reeltide.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on an 80% split of the labels and score every document."""
    doc_stats = materialize(
        compute_document_statistics(read(spark, data_dir, "documents"))
    )
    model = fit_quality_model(
        doc_stats, read(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    return model.score(doc_stats).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out(5)))
    )
    return predictions.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    return evaluate_urls(
        read(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a prediction by partial matching (PPM) model
    and a word unigram baseline, both trained on a 90% split."""
    docs = read(spark, data_dir, "documents")
    train_docs = docs.filter(~is_held_out(10))
    unigrams = fit_unigrams(train_docs)
    return score_documents(
        docs, words=unigrams, symbols=fit_context_trie(train_docs)
    ).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        col("words.n_units").alias("n_tokens"),
        "words.n_known",
        lit(unigrams.total).cast("long").alias("train_tokens"),
        col("words.log_probability").alias("base_score"),
        col("symbols.log_probability").alias("score"),
        expr("-symbols.log_probability / log10(2) / symbols.n_units").alias(
            "bits_per_byte"
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line-level quality rules and return each document's metrics, verdict and cleaned text."""
    return evaluate_documents(read(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence of each."""
    return dedup_lines(read(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_with_digests(
        read(spark, data_dir, "documents"), load_default_vocabulary()
    ).drop("token_ids")


QUERIES = [
    simhash_near_dedup,
    benchmark_decontamination,
    quality_classifier,
    language_id,
    url_filter,
    html_extraction,
    lm_scoring,
    quality_rules,
    line_dedup,
    bpe_round_trip,
]


def tokenize_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents and add SHA-256 digests so downstream readers can verify the token ids."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, vocabulary, decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))
