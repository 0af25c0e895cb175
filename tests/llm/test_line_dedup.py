"""Tests for line deduplication with hand-computed expected results."""

from millwright.llm import queries, queries_sql
from millwright.llm.line_dedup import drop_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, sort_rows, collect_results, run_duckdb

FOOTER = "all rights reserved."
COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def test_line_in_three_or_more_documents_is_kept_only_in_last(spark):
    short_line = "é" * 19
    two_doc_line = "a line of two documents only"
    rows = [
        (1, f"{FOOTER}\nfirst\n{FOOTER}\n{short_line}\n{two_doc_line}\n{two_doc_line}"),
        (2, f"\t ALL Rights Reserved.\r\n{short_line}\n\n{two_doc_line}\n"),
        (3, f"{short_line}\n{FOOTER}\n{FOOTER} "),
        (0, FOOTER),
        (-1, f" {FOOTER}"),
    ]
    assert collect_results(drop_repeated_lines(documents(spark, rows)), *COLUMNS) == [
        (-1, f" {FOOTER}", 1, 0),
        (0, "", 1, 1),
        (1, f"first\n{short_line}\n{two_doc_line}\n{two_doc_line}", 6, 2),
        (2, f"{short_line}\n\n{two_doc_line}\n", 5, 1),
        (3, rows[2][1], 3, 0),
    ]


def test_matching_is_case_insensitive_for_ascii_only(spark):
    rows = [
        (1, f"É {FOOTER}"),
        (2, f"é {FOOTER.upper()}"),
        (3, f"é {FOOTER}"),
        (4, f"é {FOOTER}"),
    ]
    assert collect_results(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "n_dropped"
    ) == [(1, 0), (2, 1), (3, 1), (4, 0)]


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    long_text = f"own\n{FOOTER}\n" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, f"a\n{FOOTER}"),
        (3, f"a\n{FOOTER}"),
        (3, f"{FOOTER}\nb"),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(spark, [*rows, (4, long_text), (5, FOOTER)])
    )
    expected = [
        (1, "", 1, 0),
        (2, "", 1, 0),
        (None, FOOTER, 1, 0),
        (3, "a", 2, 1),
        (3, "a", 2, 1),
        (3, "b", 2, 1),
    ]
    assert collect_results(deduplicated_df, *COLUMNS) == sort_rows(
        [*expected, (4, "own\n" * 50_000, 100_001, 50_000), (5, FOOTER, 1, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_lines(spark, sample_dir),
        run_duckdb(sample_dir, queries_sql.REPEATED_LINES),
    )
