"""Tests for Arrow batch size limits and tokenization across batches."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rpad
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text
from tillsight.llm import tokens
from tillsight.llm.batches import BATCH_BYTES, BATCH_BYTES_KEY, limit_batches
from tillsight.llm.queries import get_tokenizer_path


def test_limit_batches_caps_arrow_batch_size(spark):
    session = spark.newSession()
    limit_batches(session)
    texts_df = session.range(50, numPartitions=1).select(
        rpad("id", BATCH_BYTES // 10, "x")
    )

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    assert (
        texts_df.mapInArrow(count_batch_rows, "rows bigint")
        .agg(F.max("rows"))
        .first()[0]
        <= 11
    )


def test_limit_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "32m")
    limit_batches(session)
    assert session.conf.get(BATCH_BYTES_KEY) == "32m"


@pytest.mark.parametrize("known_bytes", [0, 300, 1 << 20])
def test_token_ids_are_independent_of_previous_batches(monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", known_bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokens.Encoder(tokenizer.to_str())
    base_texts = [generate_text(1, 200), "", generate_text(2, 50)]
    for texts in (
        [""],
        base_texts,
        base_texts,
        [""],
        [generate_text(3, 400), *base_texts],
    ):
        ((_, ids, offsets),) = encoder.encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # Synthetic input with deliberately invalid UTF-8.
    text = b"ba \xff de\xc3 \xf0\x9f\nfi go"
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ((_, ids, offsets),) = tokens.Encoder(tokenizer.to_str()).encode(
        pa.array([text, b" go"])
    )
    assert (
        ids[: offsets[1]].tolist()
        == tokenizer.encode(text.decode(errors="replace")).ids
    )
    assert ids[offsets[1] :].tolist() == tokenizer.encode(" go").ids
