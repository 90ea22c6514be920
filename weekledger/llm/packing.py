"""Pack documents into fixed-capacity training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import pack, ranges
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.scratch import bounded_groups
from weekledger.llm.text import iter_chunks
from weekledger.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, TokenEncoder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node holds the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << (n_bins - 1).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the offset within that bin."""
        remaining, leaf = self._room, 1
        while leaf < self._leaves:
            leaf = 2 * leaf + (remaining[2 * leaf] < size)
        offset = self._capacity - remaining[leaf]
        remaining[leaf] -= size
        node = leaf // 2
        while node and remaining[node] != (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ):
            remaining[node] = child_max
            node //= 2
        return leaf - self._leaves, offset


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Split each document's token ids into pieces, and assign each piece a position in a sequence.

    A document is split only if it exceeds ``capacity``, into full pieces and a remainder. Pieces are
    hash-partitioned into groups of about ``group_bytes`` of text, so no single source or long document
    can skew a group. Each group is packed independently: longest piece first, each into the first
    sequence that fits it. Ties are broken by ``doc_id``, ``start`` and ``ids``.

    Returns each piece's ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its token ``ids``, ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive.
    A null or empty text yields one piece containing the end token. Duplicate rows and rows with a null
    id are packed like any other, other columns are ignored, and empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for at least one token")
    docs = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_groups = math.ceil(total_bytes / group_bytes)
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            starts = ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "doc_tokens": n_tokens[doc_indices],
                    "ids": pack(ids, bounds),
                }
            )

    def first_fit_decreasing(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        tiebreakers = [(column, "ascending") for column in ("doc_id", "start", "ids")]
        pieces = pieces.drop_columns("group").sort_by(
            [("length", "descending"), *tiebreakers]
        )
        tree = TournamentTree(len(pieces), capacity)
        bin_indices, offsets = np.array(
            [tree.place(length) for length in pieces["length"].to_pylist()]
        ).T
        sequence_ids = (key[0].as_py() << 32) + bin_indices
        return pieces.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    # Salt with the input partition id to spread rows that share an id; a retried task assigns the same groups.
    group = F.pmod(
        F.xxhash64("doc_id", "start", F.spark_partition_id(), F.lit(seed)),
        F.lit(n_groups),
    )
    grouped = bounded_groups(
        docs.mapInArrow(encode_and_split, _PIECE_SCHEMA).withColumn("group", group),
        "group",
        n_groups,
    )
    return grouped.applyInArrow(
        first_fit_decreasing, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into padded training sequences.

    Returns each sequence's ``n_tokens`` before padding, its ``boundaries`` (piece start offsets, for
    attention masks), and its ``ids``, padded to ``capacity`` with ``pad_id``.
    """
    padding = F.repeat(
        F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), capacity - F.col("n_tokens")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list("offset")).alias("boundaries"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn("ids", F.concat("ids", F.unhex(padding)))
    )
