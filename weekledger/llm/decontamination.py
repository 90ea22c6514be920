"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document
span that matches the window must contain one of the first few, the window's prefix. Documents are
joined on those tokens only. A token's offset in the window determines the candidate's start position,
and candidates within their document's bounds are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekledger.llm.arrays import to_list_array, lengths_to_offsets, ranges
from weekledger.llm.corpus import ROW_KEY_TYPE, select_id_and_text, row_key
from weekledger.llm.scratch import store, workspace
from weekledger.llm.text import NOT_ALPHANUMERIC, Words, iter_chunks, ngram_hashes
from weekledger.operators.joins import lookup_join
from weekledger.storage import materialize

_BLOOM_FILTER_SLOTS = 1 << 19
_PROBE_TYPE = (
    "struct<token: bigint, place: bigint, context_start: bigint, context: string>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap matching settings. A window has ``window_words`` words, or covers the whole item if that is shorter.

    A span of the same length matches if it has at least ``percent`` percent of the window's shingles at the same offsets.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or not 0 < self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "percent must be from 1 to 100, and a shingle from one word to a window long"
            )


class _BloomFilter:
    """A 4 MB Bloom filter that prunes most tokens before the join. A large benchmark only raises its false positive rate."""

    def __init__(self, tokens: DataFrame):
        bits = F.expr(
            "shiftleft(1L, int(token >> 32 & 63)) | shiftleft(1L, int(token >> 40 & 63))"
        )
        slot = F.expr(f"token & {_BLOOM_FILTER_SLOTS - 1} AS slot")
        slot_masks = (
            tokens.groupBy(slot, "width").agg(F.bit_or(bits).alias("bits")).toArrow()
        )
        self._widths = slot_masks["width"].unique().to_pylist()
        self._slots = np.zeros(_BLOOM_FILTER_SLOTS, np.int64)
        np.bitwise_or.at(
            self._slots, slot_masks["slot"].to_numpy(), slot_masks["bits"].to_numpy()
        )

    def sift(self, words: Words) -> np.ndarray:
        """Return a three-row array with the token, start position and width of each shingle that may be in the filter."""
        hashes = words.hashes()
        candidates = [np.zeros((3, 0), np.int64)]
        for width in self._widths:
            tokens = ngram_hashes(hashes, words.offsets, width).view(np.int64)
            slots = self._slots[tokens & _BLOOM_FILTER_SLOTS - 1]
            positions = np.flatnonzero(
                slots >> (tokens >> 32 & 63) & slots >> (tokens >> 40 & 63) & 1
            )
            positions = positions[
                positions + width <= words.offsets[words.text_of(positions) + 1]
            ]
            candidates.append(
                np.stack([tokens[positions], positions, np.full_like(positions, width)])
            )
        return np.hstack(candidates)


def _split_into_windows(
    overlap: OverlapConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, (2 << 20) // overlap.window_words + 1):
        words = Words(chunk["text"], NOT_ALPHANUMERIC)
        lengths = np.repeat(
            np.minimum(words.counts, overlap.window_words), words.counts
        )
        starts = np.flatnonzero(words.room() >= lengths)
        widths = np.minimum(lengths[starts], overlap.shingle_words)
        shingle_counts = lengths[starts] - widths + 1
        tokens = ngram_hashes(
            words.hashes(), words.offsets, overlap.shingle_words
        ).view(np.int64)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"].take(words.text_of(starts)),
                "phrase": words.phrases(starts, starts + lengths[starts]),
                "width": widths,
                "tokens": to_list_array(
                    tokens[ranges(starts, shingle_counts)],
                    lengths_to_offsets(shingle_counts),
                ),
            }
        )


def _window_shingles(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per shingle of each distinct window; ``needs`` is the number of shingles required for a match."""
    items = items.selectExpr(
        "string(item_id) AS item_id", "coalesce(string(text), '') AS text"
    )
    schema = "item_id string, phrase string, width bigint, tokens array<bigint>"
    windows = items.mapInArrow(partial(_split_into_windows, overlap), schema)
    return materialize(
        windows.groupBy("phrase", "width", "tokens")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .selectExpr(
            "phrase",
            "width",
            "item_ids",
            "size(tokens) AS shingles",
            f"(size(tokens) * {overlap.percent} + 99) DIV 100 AS needs",
            "posexplode(tokens) AS (offset, token)",
        )
    )


def _count_shingles(
    sieve: _BloomFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, counts = np.unique_counts(
            sieve.sift(Words(chunk["text"], NOT_ALPHANUMERIC))[0]
        )
        yield pa.record_batch({"token": tokens, "frequency": counts})


def _select_prefix_shingles(shingles: DataFrame, docs: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than the allowed mismatches, then drop those absent from the corpus."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_shingles, _BloomFilter(shingles)), "token long, frequency long"
    )
    frequencies = materialize(
        partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    ranked_shingles = lookup_join(shingles, frequencies, "token", "left").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return materialize(
        ranked_shingles.filter("rank <= shingles - needs + 1 AND frequency > 0")
    )


def _generate_probes(
    sieve: _BloomFilter, overlap: OverlapConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix tokens, with the surrounding words that a matching window could cover."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"], NOT_ALPHANUMERIC)
        candidates = sieve.sift(words)
        tokens, positions, widths = candidates[:, np.argsort(candidates[1])]
        window_sizes = np.where(
            widths < overlap.shingle_words, widths, overlap.window_words
        )
        doc_indices = words.text_of(positions)
        starts = np.maximum(
            positions + widths - window_sizes, words.offsets[doc_indices]
        )
        contexts = words.phrases(
            starts, np.minimum(positions + window_sizes, words.offsets[doc_indices + 1])
        )
        fields = [
            tokens,
            positions - words.offsets[doc_indices],
            starts - words.offsets[doc_indices],
            contexts,
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["token", "place", "context_start", "context"]
        )
        probes = to_list_array(probes, positions.searchsorted(words.offsets))
        yield pa.record_batch(
            {"row_key": chunk["row_key"], "n_words": words.counts, "probes": probes}
        )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    shingle_match_expr = "at -> slice(seen, at, width) = slice(wanted, at, width)"
    return (
        lookup_join(
            doc_probes.select("row_key", "n_words", F.inline("probes")),
            prefixes,
            "token",
        )
        .withColumns(
            {
                "start": F.expr("place - offset"),
                "length": F.expr("shingles + width - 1"),
            }
        )
        .filter(
            "length <= n_words AND start BETWEEN context_start AND n_words - length"
        )
        .withColumn(
            "seen",
            F.expr(
                "slice(split(context, ' '), greatest(start - context_start, 0) + 1, length)"
            ),
        )
        .withColumn("wanted", F.split("phrase", " "))
        .filter(
            f"seen = wanted OR needs < shingles AND size(filter(sequence(1, shingles), {shingle_match_expr})) >= needs"
        )
    )


def _find_hits(docs: DataFrame, items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    docs = select_id_and_text(docs, row_key(docs))
    with workspace(docs.sparkSession) as persist_result:
        prefixes = _select_prefix_shingles(_window_shingles(items, overlap), docs)
        schema = f"row_key {ROW_KEY_TYPE}, n_words bigint, probes array<{_PROBE_TYPE}>"
        doc_probes = store(
            docs.mapInArrow(
                partial(_generate_probes, _BloomFilter(prefixes), overlap), schema
            )
        )
        array_exprs = {
            "hit_words": "sequence(start, start + length - 1)",
            "item_ids": "item_ids",
        }
        union_exprs = (
            f"sort_array(array_distinct(flatten(collect_set({expr})))) AS {name}"
            for name, expr in array_exprs.items()
        )
        hits = (
            _find_occurrences(doc_probes, prefixes)
            .groupBy("row_key")
            .agg(*map(F.expr, union_exprs))
        )
        output_exprs = (f"coalesce({name}, array()) AS {name}" for name in array_exprs)
        return persist_result(
            doc_probes.join(hits, "row_key", "left").selectExpr(
                "row_key", "n_words", *output_exprs
            )
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word positions (``hit_words``) and matching ``item_ids``.

    ``items`` has ``item_id`` and ``text``, and may be of any size. Text is tokenized on non-alphanumeric
    ASCII characters, and A to Z are lowercased. A word is a hit if it falls within any occurrence of
    a window, anywhere in the text. Item ids are sorted as strings.

    Null and empty texts in either input have no words. Items with a null id match but are not listed,
    and duplicate items are listed once. Each row of ``docs`` is evaluated on its own text, even if its
    id is null or duplicated. Other columns are ignored. If ``items`` is empty, there are no hits.
    """
    return _find_hits(docs, items, overlap).select(
        "row_key.doc_id", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a hit, preserving all columns."""
    contaminated_keys = materialize(
        _find_hits(docs, items, overlap)
        .filter("size(hit_words) > 0")
        .select("row_key")
        .distinct()
    )
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["row_key"], "left_anti"
    )
