"""Look up corpus-wide aggregates for every word position, without creating a Spark row per position.

The corpus is stored in blocks of a few megabytes. Each block deduplicates and packs its 64-bit keys,
then shuffles them to range-partitioned shards. A shard aggregates the values from all blocks and
replies with a result per key. A second shuffle cogroups each block with its replies.

A block emits each key once, regardless of its frequency, and the shard count scales with the corpus.
With millions of blocks, a request would hold a single key, and a hot key would reach its shard
millions of times. At that scale, groups of blocks (cohorts) first pre-aggregate their requests in
intermediate reducers (relays), limiting each stage's fan-in and fan-out to the square root of the
block count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import (
    to_list_array,
    mix64,
    pack,
    pack_varints,
    run_offsets,
    unpack,
    unpack_varints,
)
from weekledger.llm.scratch import bounded_groups, store, workspace
from weekledger.llm.text import iter_chunks

BLOCK_BYTES = 4 << 20
# Maximum block count for shuffling directly to shards. Relays affect only routing, not results.
DIRECT_BLOCKS = 16_384

# Maps a block's rows to its distinct keys in ascending order, and an int64 value or row of values per key.
RequestFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Aggregates rows by key, returning the distinct keys in ascending order, one row per key, and the inverse
# indices. Like sum or min, it must give the same result when applied to partial aggregates.
MergeFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Computes summary counts from a shard's distinct keys and their merged rows.
StatsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ADDRESS_SCHEMA = "sender bigint, kind bigint, receiver bigint"
_REQUEST_SCHEMA = f"{_ADDRESS_SCHEMA}, keys binary, values binary"
_REPLY_SCHEMA = f"{_ADDRESS_SCHEMA}, values binary, census array<bigint>"


def add_up(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts by key. Implements ``MergeFn``."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, counts[:, 0]).astype(np.int64)[:, None],
        inverse,
    )


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_kind = (
        batch.filter(pc.equal(batch["kind"], kind))
        for batch in batches
        for kind in batch["kind"].unique()
    )
    for block, chunk in enumerate(
        iter_chunks(by_kind, BLOCK_BYTES), TaskContext.get().partitionId() << 32
    ):
        rows = to_list_array(chunk.to_struct_array(), [0, len(chunk)])
        yield pa.record_batch(
            {
                "block": [block],
                "kind": chunk["kind"][:1],
                "size": [chunk.nbytes],
                "rows": rows,
            }
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Partitions one pass's keys into ``ranges`` of ``cohorts`` shards each. Each cohort has one relay per range."""

    turn: int
    turns: int
    ranges: int
    cohorts: int

    @property
    def shards(self) -> int:
        """The number of shards in this pass, which is also the number of relays."""
        return self.ranges * self.cohorts

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard ID. Shards and each cohort's relays are numbered in key order across all passes."""
        return (keys >> np.uint64(32)).astype(np.int64) * (
            self.turns * self.shards
        ) >> 32

    def first_stop(self, block: int, shard_ids: np.ndarray) -> np.ndarray:
        """Return the block's relay ID for each shard. With a single cohort, these equal the shard IDs."""
        cohort = mix64(np.array([block], np.uint64)).item() % self.cohorts
        return shard_ids - shard_ids % self.cohorts + cohort


def _build_requests(
    sender: int, kind: int, receivers: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    offsets = run_offsets(receivers)
    receivers = receivers[offsets[:-1]]
    return pa.record_batch(
        {
            "sender": np.full_like(receivers, sender),
            "kind": np.full_like(receivers, kind),
            "receiver": receivers,
            "keys": pack(keys, offsets),
            "values": pack_varints(values, offsets),
        }
    )


class _MergedRequests:
    """The requests to one relay or shard, aggregated into distinct ``keys`` with one ``merged`` row per key."""

    def __init__(self, requests: pa.Table, merge: MergeFn):
        self._addresses = requests.drop_columns(["keys", "values"])
        keys, self._offsets = unpack(requests["keys"], np.uint64)
        self._sent = unpack_varints(requests["values"]).reshape(len(keys), -1)
        self.keys, self.merged, self._same = merge(keys, self._sent)

    def replies(self, final_values: np.ndarray, census: np.ndarray | None) -> pa.Table:
        """Build each sender's reply: the per-key delta between ``final_values`` and the values it sent."""
        deltas = pack_varints(final_values[self._same] - self._sent, self._offsets)
        stats = pa.array([census] + [None] * (len(deltas) - 1), pa.list_(pa.int64()))
        return self._addresses.append_column("values", deltas).append_column(
            "census", stats
        )


def _unpack_replies(replies: pa.Table) -> np.ndarray:
    return unpack_varints(replies.sort_by("receiver")["values"])


def _emit_requests(
    ask: RequestFn, routes: _ShardRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, kind, rows in zip(
            batch["block"].to_pylist(), batch["kind"].to_pylist(), batch["rows"]
        ):
            keys, values = ask(pa.RecordBatch.from_struct_array(rows.values))
            shard_ids = routes.shard_of(keys)
            in_pass = slice(
                *shard_ids.searchsorted(
                    [routes.turn * routes.shards, (routes.turn + 1) * routes.shards]
                )
            )
            yield _build_requests(
                block,
                kind,
                routes.first_stop(block, shard_ids[in_pass]),
                keys[in_pass],
                values[in_pass],
            )


def _aggregate_on_shards(
    requests: DataFrame, merge: MergeFn, census: StatsFn | None, routes: _ShardRouter
) -> DataFrame:
    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        aggregated = _MergedRequests(shard_requests, merge)
        return aggregated.replies(
            aggregated.merged,
            census(aggregated.keys, aggregated.merged) if census else None,
        )

    return store(
        bounded_groups(requests, "receiver", routes.shards).applyInArrow(
            aggregate_shard, _REPLY_SCHEMA
        )
    )


def _aggregate_via_relays(
    requests: DataFrame, merge: MergeFn, census: StatsFn | None, routes: _ShardRouter
) -> DataFrame:
    def pre_aggregate(relay_requests: pa.Table) -> pa.Table:
        aggregated = _MergedRequests(relay_requests, merge)
        relay_id = relay_requests["receiver"][0].as_py()
        return pa.table(
            _build_requests(
                relay_id,
                0,
                routes.shard_of(aggregated.keys),
                aggregated.keys,
                aggregated.merged,
            )
        )

    def forward_replies(relay_requests: pa.Table, shard_replies: pa.Table) -> pa.Table:
        aggregated = _MergedRequests(relay_requests, merge)
        final_values = aggregated.merged + _unpack_replies(shard_replies).reshape(
            aggregated.merged.shape
        )
        stats = shard_replies["census"].drop_null().to_pylist()
        return aggregated.replies(
            final_values, np.sum(stats, axis=0) if stats else None
        )

    with workspace(requests.sparkSession) as store_result:
        relays = bounded_groups(store(requests), "receiver", routes.shards)
        replies_df = _aggregate_on_shards(
            relays.applyInArrow(pre_aggregate, _REQUEST_SCHEMA), merge, census, routes
        )
        return store_result(
            relays.cogroup(
                bounded_groups(replies_df, "sender", routes.shards)
            ).applyInArrow(forward_replies, _REPLY_SCHEMA)
        )


class Blocks:
    """Documents materialized in blocks, so every scan and task retry sees the same blocks."""

    def __init__(self, table: DataFrame, predicate: Column):
        self._table = table.filter(predicate)
        self._chosen = predicate

    @classmethod
    def of(cls, docs: DataFrame, kind: Column | int = 0) -> Blocks:
        """Materialize rows with a ``text`` column as blocks, adding an integer ``kind``. Each block holds one kind."""
        docs = docs.withColumn("kind", F.lit(kind).cast("bigint"))
        schema = f"block bigint, kind bigint, size bigint, rows array<{docs.schema.simpleString()}>"
        return cls(store(docs.mapInArrow(_split_into_blocks, schema)), F.lit(True))

    def derived(self, rows: DataFrame) -> Blocks:
        """Materialize rows derived from these documents as blocks that use at least as many shards and tasks."""
        blocks = Blocks.of(rows)
        blocks._full_blocks = max(blocks._full_blocks, self._full_blocks)
        return blocks

    def only(self, kind: int) -> Blocks:
        """Return the blocks of the given kind."""
        return Blocks(self._table, F.col("kind") == kind)

    @cached_property
    def _full_blocks(self) -> int:
        return (self._table.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES

    def exchange(
        self,
        ask: RequestFn,
        merge: MergeFn,
        census: StatsFn | None = None,
        turns: int = 1,
    ) -> DataFrame:
        """Aggregate requests by key and return the materialized replies: the global value minus the block's own.

        ``census`` optionally computes counts per shard; sum the column of that name to get their totals.
        ``turns`` splits the keys into that many passes, so shuffle files hold only one pass's keys at a time.
        """
        num_shards = max(
            self._full_blocks,
            int(self._table.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_cohorts = (
            1 if self._full_blocks <= DIRECT_BLOCKS else math.isqrt(num_shards)
        )
        aggregate = _aggregate_on_shards if num_cohorts == 1 else _aggregate_via_relays

        def run_pass(pass_index: int) -> DataFrame:
            routes = _ShardRouter(
                pass_index, turns, math.ceil(num_shards / num_cohorts), num_cohorts
            )
            return aggregate(
                self._table.mapInArrow(
                    partial(_emit_requests, ask, routes), _REQUEST_SCHEMA
                ),
                merge,
                census,
                routes,
            )

        return reduce(
            lambda left, right: left.union(right), map(run_pass, range(turns))
        )

    def revisit(
        self, func: Callable[..., pa.Table], schema: str, *exchanges: DataFrame
    ) -> DataFrame:
        """Apply ``func(rows, *replies)`` to each block. Each exchange's replies follow the block's key order."""
        num_exchanges = len(exchanges)
        tagged_dfs = (
            replies.withColumn("exchange", F.lit(index))
            for index, replies in enumerate(exchanges)
        )
        replies_df = (
            reduce(lambda left, right: left.union(right), tagged_dfs)
            .filter(self._chosen)
            .drop("census")
        )

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            by_exchange = (
                replies.filter(pc.equal(replies["exchange"], index))
                for index in range(num_exchanges)
            )
            return func(
                pa.RecordBatch.from_struct_array(block["rows"][0].values),
                *map(_unpack_replies, by_exchange),
            )

        blocks = bounded_groups(self._table, "block", self._full_blocks)
        return blocks.cogroup(
            bounded_groups(replies_df, "sender", self._full_blocks)
        ).applyInArrow(process_block, schema)
