"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of the previous
one, and all but the last preserve the input columns. Empty tables produce empty results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillsight import llm
from tillsight.llm.queries import read_table, get_tokenizer_path, train_toxicity_model
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import StoredTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified by its text alone. Null texts, empty texts and duplicate non-toxic rows
    are kept.
    """
    return llm.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their word-trigram SimHashes are within Hamming distance 2. Texts
    with no words form one cluster. Rows with a null id are dropped, and repeated rows are
    deduplicated.
    """
    return llm.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 or more bytes that repeat earlier text, and recompute ``n_chars``.

    Documents left empty by the removal are dropped, while texts that were already null or empty
    are kept. Rows with a null id are dropped, and repeated rows are deduplicated.
    """
    docs = llm.cut_repeated_substrings(docs)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from ``sf_dir``.

    Each row is checked by its text alone. Null texts, empty texts and duplicate uncontaminated
    rows are kept.
    """
    return llm.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the segments with ids and positions.

    Use :func:`tillsight.llm.assemble_sequences` to concatenate the segments. A null or empty text
    produces only the end-of-text token. Columns other than id and text are ignored.
    """
    return llm.pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed to Parquet, so losing an executor never recomputes an earlier stage.
    Checkpoints are persisted under ``output_dir``, or go to the cluster's shared scratch folder by
    default. Stages already completed there are skipped, so an interrupted run can be resumed.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
