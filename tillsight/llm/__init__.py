"""Operators that turn raw text, pages and conversations into training data for language models.

Each operator takes and returns DataFrames. :mod:`tillsight.llm.queries` applies them to a directory
of tables. Nothing else in the library depends on this package.
"""

from tillsight.llm.batches import limit_batches
from tillsight.llm.chat import format_conversations
from tillsight.llm.chunk_fingerprints import (
    chunk_fingerprint,
    containment,
    fingerprint_documents,
)
from tillsight.llm.decontamination import (
    LeakRules,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tillsight.llm.html_extraction import TemplateRules, extract_main_text
from tillsight.llm.language_id import fit_languages, identify_languages
from tillsight.llm.packing import assemble_sequences, pack_documents, place_pieces
from tillsight.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillsight.llm.substring_dedup import cut_repeated_substrings, repeated_substrings
from tillsight.llm.tokens import token_pieces
from tillsight.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillsight.llm.url_filter import UrlRule, host_word_rules, judge_urls, site_rules

__all__ = [
    "LeakRules",
    "TemplateRules",
    "UrlRule",
    "assemble_sequences",
    "benchmark_matches",
    "chunk_fingerprint",
    "containment",
    "contamination_report",
    "cut_repeated_substrings",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "extract_main_text",
    "fingerprint_documents",
    "fit_languages",
    "fit_toxicity",
    "format_conversations",
    "host_word_rules",
    "identify_languages",
    "judge_urls",
    "limit_batches",
    "near_duplicate_groups",
    "pack_documents",
    "place_pieces",
    "repeated_substrings",
    "score_toxicity",
    "site_rules",
    "token_pieces",
]
