"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from tillsight.llm.batches import limit_batches
from tillsight.llm.decontamination import contamination_report
from tillsight.llm.html_extraction import extract_main_text
from tillsight.llm.language_id import fit_languages, identify_languages
from tillsight.llm.packing import pack_documents
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.substring_dedup import repeated_substrings
from tillsight.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    host_word_rules,
    judge_urls,
    site_rules,
)

TOKENIZER_NAME = "byte_bpe_50k.json"

# Crawl policy: per-site allow/block rules, and a host keyword blocklist used when none matches.
SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
BLOCKED_HOST_WORDS = ("adult", "bets", "betting", "casino", "porn", "spam", "xxx")

# Reference SQL implementation of the same policy. Tests compare :func:`url_verdicts` against it.
URL_VERDICTS_SQL = (files(__package__) / "sql" / "url_verdicts.sql").read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Its rows are large, so this also limits the session's batch sizes."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    held_out = _is_in_fold(1, of=3).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "spans")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl policy. The longest matching site takes precedence."""
    rules = [*site_rules(SITE_RULES), *host_word_rules(BLOCK, BLOCKED_HOST_WORDS)]
    return judge_urls(read_table(spark, data_dir, "pages"), rules).drop("pattern")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte spans that duplicate earlier text, and a hash of the rest."""
    return repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "repeated_blocks")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    ).drop("ids")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
