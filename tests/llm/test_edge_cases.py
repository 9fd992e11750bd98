"""Empty tables, null keys and the whole pipeline on small tables."""

from __future__ import annotations

import os

import pytest
from labortide.llm import benchmark_leaks, language, licenses, near_duplicates, pieces, quality
from labortide.llm import repeated_lines, repeated_passages, secret_scan, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(70))


def operators(spark):
    files = os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([("q", "never seen before")], "item_id string, text string")
    return {
        "passages": repeated_passages.remove_repeated_passages,
        "lines": repeated_lines.remove_repeated_lines,
        "groups": near_duplicates.near_duplicates,
        "tokens": lambda d: token_counts.token_counts(d, f"{files}/byte_bpe_50k.json"),
        "pieces": lambda d: pieces.encoded_and_checked(d, f"{files}/piece_bpe_32k.model"),
        "secrets": lambda docs: secret_scan.document_findings(docs, secret_scan.scan_unseen(docs)),
        "leaks": lambda d: benchmark_leaks.find_leaks(d, benchmark),
        "languages": lambda d: language.identify(d, language.train(d)),
        "quality": quality.quality_verdicts,
        "licenses": licenses.license_scan,
    }


@pytest.mark.parametrize("name", ["passages", "lines", "groups", "tokens", "pieces", "secrets", "leaks", "languages", "quality", "licenses"])
def test_empty_tables_and_null_columns(spark, name):
    run = operators(spark)[name]
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, LONG, None, None, None), (None, None, None, None, None), (1, LONG, "en", "a", 1), (2, None, None, "a", 0)]
    assert run(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_different_texts_under_one_id_are_counted_apart(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [(1, f"a\nb\nc\n{passage}"), (1, passage), (1, "short"), (2, f"more {passage}")]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in texts], SCHEMA)
    for run in (repeated_passages.remove_repeated_passages, repeated_lines.remove_repeated_lines):
        found = run(docs).collect()
        assert len(found) == 4 and all(r.n_removed >= 0 for r in found)
    removed = repeated_passages.remove_repeated_passages(docs).where("doc_id = 2").first()
    assert (removed.n_removed, removed.kept_text) == (40, "more")
