"""Exact substring deduplication across documents using suffix sorting (Lee et al., 2022)."""

from contextlib import ExitStack
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.prefix_doubling import find_duplicate_spans
from millwright.llm.repeat_sieve import find_candidate_phrases
from millwright.llm.tasks import (
    Columns,
    column,
    temp_column_name,
    row_key,
    with_computed_columns,
    join_by_row_key,
)
from millwright.llm.texts import merge_spans, remove_spans
from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable

_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate substrings across documents, adding or replacing ``removed_spans`` and ``kept_bytes``.

    A byte of UTF-8 text is removed if it lies in a ``window``-byte substring that also occurs in a document
    with a smaller id. Matches are found in the original input and never cross document boundaries. Spans are
    the maximal runs of removed bytes, as zero-based, half-open ranges. They may split a multibyte character,
    so ``kept_bytes`` is binary.

    Null text is treated as empty. Rows with the same id count as one document and are not deduplicated against
    each other. Rows with a null id are excluded from matching. Every input row is returned, and empty input
    gives empty output.

    A lossless prefilter first excludes text that can't be duplicated and splits the rest into phrases. Identical
    phrases are sorted only once, so even a passage found in a third of all documents is handled efficiently.
    Prefix doubling then ranks the suffixes of the distinct phrases, with about ``block_bytes`` positions per task.
    """
    if window < 2:
        raise ValueError("The window must be at least 2 bytes")
    text = F.coalesce(column(text_column), F.lit("")).cast("binary")
    texts = docs.select(*row_key(id_column, text_column), text.alias("text")).filter(
        "id IS NOT NULL"
    )
    with ExitStack() as cleanup:
        phrases = ScratchTable(
            find_candidate_phrases(texts, window, block_bytes, cleanup)
        )
    occurrences = ScratchTable(
        phrases.rows.selectExpr(
            "id", "text_hash", "start", "digest", "length(content) AS size"
        )
    )
    distinct_phrases = ScratchTable(
        phrases.rows.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("id", "kin", "content"))
        )
    )
    phrases.drop()
    duplicate_spans = find_duplicate_spans(
        *_assign_blocks(distinct_phrases.rows, block_bytes),
        window,
        release=distinct_phrases.drop,
    )

    # In the first document with a phrase, remove only the spans found by suffix sorting. Elsewhere, remove all of it.
    spans_by_phrase = duplicate_spans.rows.groupBy("digest").agg(
        F.collect_list(F.array("start", "end")).alias("found")
    )
    phrase_matches = (
        occurrences.rows.groupBy("digest")
        .agg(F.min("id").alias("first_id"))
        .join(spans_by_phrase, "digest", "left")
    )
    spans_to_remove = ScratchTable(
        salted_join(occurrences.rows, phrase_matches, ["digest"])
        .selectExpr(
            "id",
            "text_hash",
            "start",
            "explode(IF(id > first_id, array(array(0L, size)), found)) AS span",
        )
        .groupBy("id", "text_hash")
        .agg(
            F.collect_set(F.expr("array(start + span[0], start + span[1])")).alias(
                "spans"
            )
        )
    )
    occurrences.drop()
    duplicate_spans.drop()

    temp_column = temp_column_name()
    joined = join_by_row_key(
        docs, spans_to_remove.rows, temp_column, id_column, text_column
    )
    matched_text = F.when(F.col(temp_column).isNotNull(), text)
    result = with_computed_columns(
        joined,
        _remove_matched_spans,
        _RESULT_SCHEMA,
        matched_text,
        F.col(temp_column)["spans"],
    ).drop(temp_column)
    return result.withColumn("kept_bytes", F.coalesce("kept_bytes", text))


def _assign_blocks(phrases: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the phrases with a block ``address`` column, along with the number of blocks.

    Phrases with the same locality key (``kin``) are colocated, so their block sends the pairs they have in
    common only once. Large groups are salted across several blocks.
    """
    n_blocks = max(
        1,
        ceil(
            phrases.selectExpr("coalesce(sum(length(content)), 0)").first()[0]
            / block_bytes
        ),
    )
    n_salts = F.ceil(F.sum(F.length("content")) * 16 / block_bytes).alias("parts")
    large_groups = phrases.groupBy("kin").agg(n_salts).filter("parts > 1")
    address_expr = f"pmod(xxhash64(kin, pmod(xxhash64(digest), coalesce(parts, 1))), {n_blocks}) AS address"
    return (
        salted_join(phrases, large_groups, ["kin"], "left").selectExpr(
            *phrases.columns, address_expr
        ),
        n_blocks,
    )


def _remove_matched_spans(texts: pa.Array, hits: pa.Array) -> Columns:
    spans = [merge_spans(doc_spans or []) for doc_spans in hits.to_pylist()]
    kept_bytes = [
        remove_spans(text, doc_spans) if doc_spans else None
        for text, doc_spans in zip(texts.to_pylist(), spans)
    ]
    return {"removed_spans": spans, "kept_bytes": kept_bytes}
