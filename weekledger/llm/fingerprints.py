"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary about once per *block size*, so
an edit affects only nearby boundaries. Each chunk is hashed to one character of a signature. The
fingerprint format is ``block size:signature:signature at twice that size``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from weekledger.llm.arrays import mix64
from weekledger.llm.corpus import select_id_and_text

WINDOW = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_LONG_RUN = re.compile(r"(.)(?=\1\1\1)")


def _rolling_hashes(data: bytes) -> np.ndarray:
    padded = bytes(WINDOW - 1) + data + bytes(8 - WINDOW)
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return mix64(windows & np.uint64((1 << 8 * WINDOW) - 1))


def _find_boundaries(hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return the chunk end offsets. A boundary at one block size is also a boundary at all smaller sizes."""
    return np.flatnonzero(hashes < np.uint64(2**64 // block_size)) + 1


def _signature(data: bytes, boundaries: np.ndarray) -> str:
    """Hash each chunk to one character. A run of previously seen chunks is treated as a single chunk."""
    starts, seen, in_run = [], set(), False
    for start, end in pairwise([0, *boundaries.tolist(), len(data)]):
        is_duplicate = (chunk := data[start:end]) in seen
        if chunk and not (is_duplicate and in_run):
            starts.append(start)
        seen.add(chunk)
        in_run = is_duplicate
    spans = pairwise([*starts, len(data)])
    return "".join(
        [
            _BASE64[xxhash.xxh3_64_intdigest(data[start:end]) % 64]
            for start, end in spans
        ]
    )


def piecewise_hash(data: bytes) -> str:
    """Compute a fuzzy fingerprint covering all of ``data``.

    The block size is halved until there are at least ``SIGNATURE_LENGTH // 2`` boundaries or it reaches
    ``MIN_BLOCK_SIZE``, then doubled while the signature is longer than ``2 * SIGNATURE_LENGTH``.
    """
    hashes = _rolling_hashes(data)
    block_size = MIN_BLOCK_SIZE
    signature_cache = {}

    def get_signature(size: int) -> str:
        if size not in signature_cache:
            signature_cache[size] = _signature(data, _find_boundaries(hashes, size))
        return signature_cache[size]

    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    while (
        len(_find_boundaries(hashes, block_size)) < SIGNATURE_LENGTH // 2
        and block_size > MIN_BLOCK_SIZE
    ):
        block_size //= 2
    while len(get_signature(block_size)) > 2 * SIGNATURE_LENGTH:
        block_size *= 2
    return f"{block_size}:{get_signature(block_size)}:{get_signature(2 * block_size)}"


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance with a bit-parallel algorithm that packs each DP row into an integer."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _signature_similarity(left: str, right: str) -> float:
    left, right = _LONG_RUN.sub("", left), _LONG_RUN.sub("", right)
    # Isolated characters can match by chance, so also require a common substring.
    min_run_length = max(1, min(WINDOW, len(left) // 4, len(right) // 4))
    if not any(
        left[start : start + min_run_length] in right
        for start in range(len(left) - min_run_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def compare(left: str, right: str) -> float:
    """Return the highest similarity of two fingerprints across their shared block sizes: 1 if equal, 0 if unrelated."""
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs
            if size in right_sigs
        ),
        default=0.0,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply :func:`compare` to two columns of stored fingerprints, returning null if either is null."""

    def compare_all(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare(*pair) for pair in pairs], pa.float64()
        )

    return F.arrow_udf(compare_all, DoubleType())(left, right)


def fingerprint_versions(
    df: DataFrame, text_col: str, version_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Fingerprint ``text_col`` and each of ``version_cols``, and score each version's similarity to the text.

    Returns ``keep_cols``, the text's ``fingerprint``, and for each version ``<version>_fingerprint`` and
    a ``near_<version>`` score from 0 to 1. Null texts are treated as empty, and two empty texts are equal.
    """
    fields = [
        *df.select(*keep_cols).schema.fields,
        StructField("fingerprint", StringType()),
    ]
    for version in version_cols:
        fields += [
            StructField(f"{version}_fingerprint", StringType()),
            StructField(f"near_{version}", DoubleType()),
        ]
    names = [field.name for field in fields]

    def hash_and_compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base_hashes, *hashes_by_version = (
                [piecewise_hash(data.as_py()) for data in texts]
                for texts in batch.columns[len(keep_cols) :]
            )
            columns = [
                *batch.columns[: len(keep_cols)],
                pa.array(base_hashes, pa.string()),
            ]
            for version_hashes in hashes_by_version:
                columns += [
                    pa.array(version_hashes, pa.string()),
                    pa.array(map(compare, base_hashes, version_hashes), pa.float64()),
                ]
            yield pa.record_batch(columns, names)

    binary_cols = (
        F.coalesce(column, F.lit("")).cast("binary").alias(column)
        for column in (text_col, *version_cols)
    )
    return df.select(*keep_cols, *binary_cols).mapInArrow(
        hash_and_compare, StructType(fields)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every row, without a shuffle.

    Identical texts get identical fingerprints, regardless of id; a null or empty text gets ``3::``. A
    fingerprint covers the whole text in about 100 characters, rarely up to 200. Other columns are ignored.
    """
    return fingerprint_versions(select_id_and_text(docs), "text", [], ["doc_id"])
