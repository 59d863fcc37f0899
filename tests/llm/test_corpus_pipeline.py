"""End-to-end pipeline tests on the sample documents, with synthetic test cases injected."""

import os
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tillsight.llm.queries import TOKENIZER_NAME, read_table
from tillsight.sources.scratch import materialize

TABLES = ("documents", "labels", "benchmark")
CLEAN, COPY, QUOTING, LEAK, TOXIC, NULL, EMPTY, LONG = range(10**6, 10**6 + 8)
PASSAGE = generate_text(1, 60)


@pytest.fixture(scope="module")
def planted(medium_tables):
    docs, labels, benchmark = (
        pq.read_table(f"{medium_tables}/{name}.parquet") for name in TABLES
    )
    toxic_docs = (
        docs.join(labels, "doc_id", join_type="inner").to_pandas().query("toxic == 1")
    )
    return {
        CLEAN: f"{generate_text(2, 200)}.{PASSAGE}",
        COPY: f"{generate_text(2, 200)}.{PASSAGE}".replace(" ", "  "),
        QUOTING: f"{generate_text(3, 200)}!{PASSAGE}",
        LEAK: f"{generate_text(4, 100)} {'  '.join(benchmark['text'][0].as_py().split())}",
        TOXIC: " ".join(sorted(toxic_docs.text)[:5]),
        NULL: None,
        EMPTY: "",
        LONG: generate_text(5, 100_000, "xa xe xi xo xu qa qe qi".split()),
        None: "stray",
    }


@pytest.fixture(scope="module")
def outputs(spark, medium_tables, planted):
    docs = read_table(spark, medium_tables, "documents")
    injected_docs = pa.table(
        {"doc_id": list(planted) * 2, "text": list(planted.values()) * 2}
    )
    docs = with_conflicting_columns(
        docs.unionByName(spark.createDataFrame(injected_docs), allowMissingColumns=True)
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, medium_tables))
    return results


def test_each_stage_removes_only_expected_documents(outputs, planted):
    remaining_ids, removed_ids = set(planted), {}
    for name, docs in outputs.items():
        removed_ids[name] = remaining_ids - {
            doc_id for (doc_id,) in collect_rows(docs, "doc_id")
        }
        remaining_ids -= removed_ids[name]
    assert list(removed_ids.values()) == [
        set(),
        {TOXIC},
        {COPY, EMPTY, None},
        set(),
        {LEAK},
        set(),
    ]


def test_stages_before_packing_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes for docs in list(outputs.values())[:-1]
    )


def test_packing_uses_text_with_repeated_passages_removed(outputs, planted):
    text = planted[QUOTING].removesuffix(PASSAGE)
    doc_filter = f"doc_id = {QUOTING}"
    cleaned_df = outputs["benchmark_decontamination"].where(doc_filter)
    assert collect_rows(cleaned_df, "text", "n_chars") == [(text, len(text))]

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}")
    ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
    packed = collect_rows(outputs["packing"].where(doc_filter), "ids", "ids_crc32")
    assert packed == [(ids.tobytes(), zlib.crc32(ids.tobytes()))]


def test_interrupted_run_resumes_on_empty_corpus(
    spark, medium_tables, tmp_path, outage
):
    for name in TABLES[1:]:
        shutil.copy(f"{medium_tables}/{name}.parquet", tmp_path)
    schema = pq.read_schema(f"{medium_tables}/documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    with outage(f"{tmp_path}/suffix_array_dedup"):
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path))
    assert (
        collect_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path)))
        == []
    )
    assert len(list((tmp_path / "toxicity").iterdir())) == 1
