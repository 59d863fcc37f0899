"""Tests for deduplication by id, including heavily skewed ids."""

import re

from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.sessions import as_if_huge
from tillsight.llm.frames import deduplicate_by_id


def test_skewed_id_is_partially_deduplicated_before_shuffle_with_same_result(spark):
    rows = [(max(n, 200), f"text {n % 50}") for n in range(300)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "stray"), (200, None)])
    )
    expected = collect_rows(deduplicate_by_id(docs))
    assert [row[0] for row in expected] == list(range(200, 300))
    with as_if_huge(spark):
        deduplicated_df = deduplicate_by_id(docs)
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
        )
        assert collect_rows(deduplicated_df) == expected
