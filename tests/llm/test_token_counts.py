"""Tests for token counting against SentencePiece and a naive BPE reference implementation."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millwright.llm import queries
from millwright.llm.pieces import SPACE_MARKER, Vocabulary
from millwright.llm.token_counts import Transducer, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    read_sample_table,
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def count_reference_bpe_tokens(text, priorities):
    tokens = list(text)
    while merges := [
        (priorities[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in priorities
    ]:
        i = min(merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return sum(1 if token in priorities else len(token.encode()) for token in tokens)


@settings(deadline=None, database=None, max_examples=300)
@given(
    priorities=st.dictionaries(
        st.text("aab", min_size=1, max_size=5),
        st.integers(0, 5),
        min_size=4,
        max_size=30,
    ),
    texts=st.lists(st.text("aaaabbé", max_size=60), min_size=1, max_size=8),
    chunk_length=st.sampled_from([1, 3, 64]),
)
def test_counts_match_reference_bpe_with_ties_and_unordered_merges(
    priorities, texts, chunk_length
):
    transducer = Transducer(Vocabulary(priorities, dummy_prefix=False), chunk_length)
    assert transducer.count([text.encode() for text in texts]).tolist() == [
        count_reference_bpe_tokens(t, priorities) for t in texts
    ]


def test_edge_case_counts_match_sentencepiece_across_transducer_resets(
    model_path, library
):
    vocabulary = Vocabulary.load(model_path)
    rng = random.Random(0)
    pieces = list(vocabulary.priorities)
    texts = [
        "a" * 20_001,
        " " * 5000,
        "x" + "=" * 3001,
        "<s> </s><unk><0x41>",
        f"{SPACE_MARKER}a {SPACE_MARKER}",
        "𠀀�;\r\n\r\n",
    ]
    texts += [
        "".join(rng.choices(pieces, k=20)).replace(SPACE_MARKER, rng.choice(["", " "]))
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choice(" =-*.a\r") * rng.randint(1, 40) for _ in range(30))
        for _ in range(100)
    ]
    encoded = [text.encode() for text in texts] + [b"broken \xff\xe2\x82 bytes"]
    transducer = Transducer(vocabulary, max_states=1000)
    for batch in (encoded[::2], encoded[1::2]):
        assert transducer.count(batch).tolist() == [
            len(library.encode(text)) for text in batch
        ]


def test_counts_tokens_in_edge_case_rows_and_long_text(spark, model_path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (3, "x"),
        (None, "no id"),
    ]
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text in rows]
    assert collect_results(
        count_tokens(documents(spark, rows), model_path), "doc_id", "n_tokens"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_rejects_non_bpe_model(tmp_path):
    # A stub model file with default settings; the default model type is unigram.
    (tmp_path / "unigram.model").write_bytes(b"\x12\x00\x1a\x00")
    with pytest.raises(ValueError, match="BPE model type"):
        Vocabulary.load(str(tmp_path / "unigram.model"))


def test_query_matches_sentencepiece(spark, sample_dir, library):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            count := len(library.encode(doc["text"])),
            count > 4096,
        )
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )
