"""Tests for the corpus pipeline using injected edge cases. All text is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millwright.sources.workspace import ScratchTable
from tests.llm.corpus import generate_syllable_text, documents, collect_results

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"north": "kra skø tt um bre vik", "south": "la li ó ne do sa"}
FOOTER = "kratt skøum brevik umtt vikkra"
CONTAMINATED_TEXT = generate_syllable_text(900, SYLLABLES["north"], 14)


def write_documents(data_dir, rows):
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(zip(("doc_id", "text", "lang", "source", "n_chars"), types))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [CONTAMINATED_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    languages = dict(enumerate(list(SYLLABLES) * 10))
    clean_texts = {
        doc_id: generate_syllable_text(doc_id, SYLLABLES[lang], 100)
        for doc_id, lang in languages.items()
    }
    unique_texts = {
        doc_id: generate_syllable_text(
            doc_id, SYLLABLES["north"], 200_000 if doc_id == 60 else 30
        )
        for doc_id in (40, 41, 42, 60)
    }
    dirty_texts = {
        30: None,
        31: "",
        32: "1234 !!",
        33: "天地玄黄宇宙洪荒",
        43: FOOTER,
        50: clean_texts[0],
        51: f"{clean_texts[2]} um",
    }
    dirty_texts |= {
        doc_id: f"{unique_texts[doc_id]}\n{FOOTER}" for doc_id in (40, 41, 42)
    }
    dirty_texts |= {
        39: FOOTER,
        60: f"{unique_texts[60]} {CONTAMINATED_TEXT}.",
        61: f"{CONTAMINATED_TEXT} um",
    }
    texts = clean_texts | dirty_texts
    rows = [
        (doc_id, text, languages.get(doc_id), [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    expected_changes = {
        "language_id": ({30, 31, 32, 33}, {}),
        "line_dedup": ({39}, {doc_id: unique_texts[doc_id] for doc_id in (40, 41, 42)}),
        "near_duplicates": ({50, 51}, {}),
        "decontamination": ({61}, {60: f"{unique_texts[60]} ."}),
    }

    data_dir = write_documents(tmp_path, [])
    docs_df = documents(spark, [*rows, rows[5]], SCHEMA).selectExpr(
        "*", "7 AS score", "8 AS kept_text"
    )
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = ScratchTable(stage(spark, docs_df, data_dir)).rows
        dropped_ids, edited_texts = expected_changes[stage_name]
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | edited_texts
        assert docs_df.dtypes == input_dtypes
        assert dict(collect_results(docs_df, "doc_id", "text")) == texts, stage_name
    assert sorted(
        collect_results(docs_df, "doc_id", "lang", "n_chars", "score", "kept_text")
    ) == sorted(
        (doc_id, languages.get(doc_id, "north"), len(text), 7, 8)
        for doc_id, text in texts.items()
    )

    mixed_rows = collect_results(
        corpus_pipeline.mix_sources(spark, docs_df, data_dir), "doc_id", "text"
    )
    total_words = sum(len(text.split()) for text in texts.values())
    assert sum(len(text.split()) for _, text in mixed_rows) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert max(Counter(doc_id for doc_id, _ in mixed_rows).values()) == 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
