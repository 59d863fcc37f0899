"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ ü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    count cut digest fingerprint firsts host key keys label length match number offset other_id part
    path position prediction rank row_key score sequence_id shard size slot spans start verdict
""".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(spark, values, **columns):
    """Build a DataFrame from tuples. Keyword arguments map column names to ``int`` or ``str``."""
    arrow_types = {int: pa.int64(), str: pa.string()}
    schema = pa.schema(
        {name: arrow_types.get(dtype, dtype) for name, dtype in columns.items()}
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in values], schema)
    return spark.createDataFrame(table)


def make_documents_df(spark, values):
    return make_df(spark, values, doc_id=int, text=str)


def with_conflicting_columns(df):
    """Add a string column for each potentially conflicting name not already in the DataFrame."""
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_cols, lit("extra")))
