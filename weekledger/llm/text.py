"""Words and word n-grams of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekledger.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_cache_slices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack,
    ranges,
    run_offsets,
    find_true_runs,
    unpack,
)
from weekledger.llm.hashing import span_hashes

# Sets of bytes that separate words. They are all ASCII, so no UTF-8 character is ever cut.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    size: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a task works on ``size`` bytes of text, plus one row, at a time."""
    for batch in batches:
        lengths = sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, stop - start)


class Words:
    """The words of some texts, all in a row. Text ``i`` owns those from ``offsets[i]`` to ``offsets[i + 1]``.

    With ``lower``, A to Z count as a to z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ):
        data, self._bounds = unpack(texts, np.uint8)
        inside = np.ones(len(data), bool)
        for low, high in zip(
            *find_true_runs(np.isin(np.arange(256), list(separators)))
        ):
            inside &= data - np.uint8(low) >= np.uint8(high - low)
        joined = np.zeros(len(data) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
        joined[self._bounds] = False
        self._starts = np.flatnonzero(inside > joined[:-1])
        self._stops = np.flatnonzero(inside > joined[1:]) + 1
        self._data = data | (data - ord("A") < 26) * np.uint8(32) if lower else data
        self.offsets: np.ndarray = np.searchsorted(self._starts, self._bounds)
        self.counts: np.ndarray = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def spellings(self, places: np.ndarray) -> pa.BinaryArray:
        """The bytes of these words."""
        edges = np.zeros(2 * len(self) + 1, np.int32)
        edges[1::2], edges[2::2] = self._starts, self._stops
        return pack(self._data, edges).take(2 * places + 1)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings(np.arange(len(self))).dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's place in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self._data, self._starts, self._stops)

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that each of these words belongs to."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the words ``[start, stop)`` begin and end within their text, in bytes."""
        origin = self._bounds[self.text_of(starts)]
        return self._starts[starts] - origin, self._stops[stops - 1] - origin

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        """The words ``[start, stop)``, joined by single spaces."""
        words = self.spellings(ranges(starts, stops - starts)).view(pa.string())
        return pc.binary_join(
            to_list_array(words, lengths_to_offsets(stops - starts)), " "
        )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int, ending: bool = False
) -> np.ndarray:
    """A 64-bit hash of the ``width`` words that start, or end, at each word; fewer at the text's border."""
    gap = width - 1
    is_word = np.ones(len(hashes) + gap * len(offsets), bool)
    is_word[(offsets + gap * np.arange(len(offsets)))[:, None] + np.arange(gap)] = False
    padded = np.zeros(len(is_word), np.uint64)
    padded[is_word] = hashes
    combined = padded[gap:].copy()
    for part in iter_cache_slices(len(combined)):
        for back in range(1, width):
            combined[part] *= np.uint64(GOLDEN_RATIO_64)
            combined[part] += padded[gap - back :][part]
    return mix64(combined[is_word[gap:] if ending else is_word[: len(combined)]])
