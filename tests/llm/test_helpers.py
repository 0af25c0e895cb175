"""Tests for the array, text and shuffle helpers used by the operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from millwright.llm.arrays import argsort_hashes, pack, unpack
from millwright.llm.exchange import MESSAGE_SCHEMA, Exchange
from millwright.llm.tasks import map_batches
from millwright.llm.texts import (
    ALPHANUMERIC,
    BATCH_BYTES,
    NOT_SPACE,
    Texts,
    iter_batch_slices,
    tokenize_words,
)

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(
        arrays(st.sampled_from(["i8", "u8", "u1", "f4", "?"]), st.integers(0, 20)),
        max_size=3,
    ),
    st.booleans(),
)
def test_pack_unpack_round_trip_is_lossless(columns, presort):
    columns = [np.sort(column) if presort else column for column in columns]
    columns += [column.view(f"V{column.itemsize}") for column in columns]
    assert [(c.dtype, c.tobytes()) for c in unpack(pack(*columns))] == [
        (c.dtype, c.tobytes()) for c in columns
    ]


@hypothesis_settings
@given(arrays("u8", st.integers(0, 50)))
def test_argsort_hashes_matches_stable_argsort(values):
    assert argsort_hashes(values).tolist() == np.argsort(values, kind="stable").tolist()


@hypothesis_settings
@pytest.mark.parametrize(
    "kind, pattern",
    [(NOT_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")],
    ids=["any", "alnum"],
)
@given(
    texts=st.lists(st.none() | st.text("aaaaaaAb1É .\n\x0b\0", max_size=40), max_size=6)
)
def test_tokens_and_hashes_match_regex_tokenization(kind, pattern, texts):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    words = tokenize_words(
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:]), kind
    )
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    word_hash_pairs = set(
        zip(
            (word for doc_words in expected for word in doc_words),
            words.hashes.tolist(),
        )
    )
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(words.hashes.tolist()))
    )


def test_batches_are_bounded_without_splitting_texts():
    column = pa.array(["a" * (BATCH_BYTES // 2)] * 3 + ["b" * 3 * BATCH_BYTES, None])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(column)
    ] == [(0, 2), (2, 4), (4, 5)]


@pytest.mark.parametrize("fan_out", [100, 4])
def test_single_and_multi_hop_exchange_routes_all_records(spark, fan_out):
    exchange = Exchange(37, fan_out)

    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(ids % 37, ids)
            yield exchange.send(ids[ids < 5], -ids[ids < 5], topic=1)

    def receive(address, messages_by_topic):
        for topic, (values,) in messages_by_topic.items():
            yield {
                "address": [address] * len(values),
                "topic": [topic] * len(values),
                "n": values,
            }

    messages_df = map_batches(spark.range(1000, numPartitions=5), send, MESSAGE_SCHEMA)
    received = exchange.deliver(
        messages_df, receive, "address long, topic int, n long"
    ).collect()
    assert sorted(received) == sorted(
        [(n % 37, 0, n) for n in range(1000)] + [(n, 1, -n) for n in range(5)]
    )
