"""Shuffle many small records as packed messages, for cases where Spark's per-row overhead would exceed the payload."""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import pack, runs, unpack
from millwright.llm.tasks import Columns, map_groups

MESSAGE_SCHEMA = "address long, topic int, body binary"

# The columns of the records delivered to one address, keyed by topic.
ColumnsByTopic = dict[int, list[np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """Routes records to numbered addresses. The records for each address must fit in a single task.

    Partitioning a task's records across millions of addresses would leave about one record per message.
    With more than ``fan_out`` addresses, records therefore go through a multi-stage shuffle, where each
    stage routes on one digit of the address and repacks them.
    """

    addresses: int
    fan_out: int = 512

    def send(
        self, destinations: np.ndarray, *columns: np.ndarray, topic: int = 0
    ) -> Columns:
        """Pack records into ``MESSAGE_SCHEMA`` rows inside a task, preserving their order per address."""
        return _pack_messages(
            destinations.astype(np.int64), columns, topic, self._spans()[0]
        )

    def deliver(
        self,
        parcels: DataFrame,
        handler: Callable[..., Iterable[Columns]],
        schema: str,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``handler(address, columns_by_topic)`` once per address, also passing any cogrouped rows of ``beside``."""
        for span in self._spans()[1:]:
            parcels = map_groups(
                [parcels], "address", partial(_relay_messages, span), MESSAGE_SCHEMA
            )
        dfs = [parcels] if beside is None else [parcels, beside]
        return map_groups(
            dfs,
            "address",
            lambda address, group, *rest: handler(
                address, _unpack_messages(group), *rest
            ),
            schema,
        )

    def wave(self, index: int, n_waves: int) -> str:
        """Return a SQL predicate on ``address`` that selects one wave's addresses and all messages routed to them."""
        return f"address DIV {self._spans()[0]} % {n_waves} = {index}"

    @property
    def hops(self) -> int:
        """The number of shuffles a record goes through. Each one keeps a copy of it on disk."""
        return len(self._spans())

    def _spans(self) -> list[int]:
        """Return the number of addresses that share a message at each shuffle stage."""
        hops = 1
        while self.fan_out**hops < self.addresses:
            hops += 1
        return [
            ceil(self.addresses ** (1 / hops)) ** remaining
            for remaining in reversed(range(hops))
        ]


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_records: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate column batches until they reach ``min_records``, to avoid tiny messages. The last may be smaller."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= min_records:
            columns = _concat_columns(buffer)
            buffer = []
            size = 0
            yield columns
    if size:
        yield _concat_columns(buffer)


def _concat_columns(batches: list) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*batches)]


def _pack_messages(
    destinations: np.ndarray, columns: Iterable[np.ndarray], topic: int, span: int
) -> Columns:
    """Pack one message per range of ``span`` addresses. A content hash picks the relay address within the range."""
    if span > 1:
        columns = [*columns, destinations]
    buckets = destinations // span
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    columns = [column[order] for column in columns]
    bodies = {
        bucket: pack(*(column[segment] for column in columns))
        for bucket, segment in runs(buckets[order])
    }
    addresses = [
        bucket * span + zlib.crc32(body[:256]) % span for bucket, body in bodies.items()
    ]
    return {
        "address": addresses,
        "topic": [topic] * len(bodies),
        "body": list(bodies.values()),
    }


def _unpack_messages(parcels: pa.Table) -> ColumnsByTopic:
    by_topic = defaultdict(list)
    for topic, body in zip(parcels["topic"].to_pylist(), parcels["body"]):
        by_topic[topic].append(unpack(body.as_py()))
    return {topic: _concat_columns(batches) for topic, batches in by_topic.items()}


def _relay_messages(span: int, _: int, parcels: pa.Table) -> Iterator[Columns]:
    for topic, (*columns, destinations) in _unpack_messages(parcels).items():
        yield _pack_messages(destinations, columns, topic, span)
