"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, split every document's shingles into compact windows.
2. Match each compact window with the earliest one in the corpus that has the same min-hash. With one match
   per window, the number of matches is linear rather than quadratic in the number of copies of a passage.
3. Use an interval join to find regions where enough hash functions point to the same earlier document.
4. Fetch both passages and verify the candidate by comparing their shingles.
5. The earliest window may belong to a fragment or variant of a passage and mask its true source. All text
   that shares enough min-hashes with other documents is therefore searched again by shingle. A sliding
   window from which more words could be removed is compared with the excerpts that contain its rarest
   shingles (the probes), until it is resolved or all of those excerpts have been checked.
6. A common line or repeated word is too short to be a passage, so a source must also share a nearby shingle
   (a partner). After the first few dozen sources, such a shingle is joined on (shingle, partner) pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import (
    count_covering_intervals,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack,
    ranges,
    run_offsets,
    segment_sums,
    find_true_runs,
    unpack,
)
from weekledger.llm.blocks import Blocks, add_up
from weekledger.llm.compact_windows import compact_windows, merge_intervals
from weekledger.llm.corpus import ROW_KEY_TYPE, select_id_and_text, row_key
from weekledger.llm.scratch import store, workspace
from weekledger.llm.text import Words, iter_chunks, ngram_hashes
from weekledger.operators.joins import HotKeys, shuffle_lookup_join

_CANDIDATE_SCHEMA = f"row_key {ROW_KEY_TYPE}, start bigint, text binary, source bigint, source_span bigint"
_PASSAGE_SQL_TYPE = (
    "struct<start: bigint, end: bigint, source_doc_id: bigint, similarity: double>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": "int64", "end": "int64", "source_doc_id": "int64", "similarity": "double"}
)
_VERIFIED_SPAN_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, start bigint, span {_PASSAGE_SQL_TYPE}"
)
_EXCERPT_SCHEMA = f"row_key {ROW_KEY_TYPE}, start bigint, text binary, spans array<{_PASSAGE_SQL_TYPE}>, octaves binary"
_EXCERPT_KEY = ["row_key", "start"]
_PROBES_SCHEMA = "probes array<struct<shingle: bigint, partner: bigint>>, probed binary"
_UNRESOLVED_SCHEMA = f"{_EXCERPT_SCHEMA}, held array<struct<shingle: bigint, due: bigint>>, {_PROBES_SCHEMA}"
_COMPARED_SCHEMA = f"{_EXCERPT_SCHEMA}, {_PROBES_SCHEMA}"

# Each round checks about 2 ** reach sources per shingle. The fanout exponent (reach) grows until all are covered.
_INITIAL_FANOUT = 2
_FANOUT_STEP = 4
_WINDOWS_PER_BATCH = 16_384
# Up to this fanout exponent, sources match on the shingle alone. Above it, they must also contain a partner.
_OPEN_REACH = _INITIAL_FANOUT + _FANOUT_STEP
# A source with more partners than this is indexed under a wildcard instead, which matches any partner.
_LISTED_PARTNERS = 64
_ANY_PARTNER = 0
# Demand levels: why a document needs a shingle's sources. The higher level implies the lower one.
_AS_PARTNER, _AS_PROBE = 1, 2


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds for duplicate passages: at least ``least_words`` words and ``percent`` shingle Jaccard similarity.

    Shingles are counted with multiplicity. A candidate needs matching min-hashes for ``votes`` of the
    ``hashes`` hash functions. The defaults give 99% recall for a window exactly at the threshold.
    """

    least_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 8
    votes: int = 4

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.least_words and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit into a passage, and votes must be from 1 to hashes"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def width(self) -> int:
        """Number of shingles in a sliding window of ``least_words`` words."""
        return self.least_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Minimum number of shingles that two windows must share to be similar."""
        return math.ceil(2 * self.width * self.percent / (100 + self.percent))

    @property
    def widest_step(self) -> int:
        """Maximum distance between consecutive shared shingles in a passage."""
        return 2 * (self.width - self.least_shared) + 1


class _BlockWindows:
    """The compact windows of a block, across all hash functions.

    Sliding windows starting in ``[first, stop)`` have the min-hash ``signature``. Each ``origin`` row
    holds the document id, the byte span of those windows (start and end packed into one integer), and
    a flag for whether the signature is known to occur in multiple documents.
    """

    def __init__(self, rows: pa.RecordBatch, repeats: PassageConfig):
        self.words = words = Words(rows["text"])
        shingles = ngram_hashes(words.hashes(), words.offsets, repeats.shingle_words)
        left = words.offsets[:-1]
        right = words.offsets[1:] - repeats.shingle_words + 1
        per_seed = []
        for seed in range(repeats.hashes):
            hashes = mix64(shingles, seed)
            windows = compact_windows(hashes, left, right, repeats.width)
            # Min-hashes skew small, so rehash them to distribute them evenly across shards.
            per_seed.append(
                (mix64(hashes[windows.centre]), *windows.starts(repeats.width))
            )
        self.signature, self.first, self.stop = map(np.concatenate, zip(*per_seed))
        start, end = words.byte_spans(self.first, self.stop - 1 + repeats.least_words)
        doc_ids = rows["doc_id"].to_numpy()[words.text_of(self.first)]
        self.origin = np.column_stack(
            [doc_ids, start << 32 | end, np.zeros_like(start)]
        )


def _merge_min_origins(
    signatures: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct signatures, the minimum origin of each, and the inverse indices."""
    distinct, inverse = np.unique(signatures, return_inverse=True)
    doc_ids, spans = np.full((2, len(distinct)), np.iinfo(np.int64).max)
    np.minimum.at(doc_ids, inverse, origins[:, 0])
    in_first_doc = origins[:, 0] == doc_ids[inverse]
    np.minimum.at(spans, inverse[in_first_doc], origins[in_first_doc, 1])
    multi_doc = np.zeros_like(spans)
    multi_doc[inverse[~in_first_doc | (origins[:, 2] > 0)]] = 1
    return distinct, np.column_stack([doc_ids, spans, multi_doc]), inverse


def _request_origins(
    repeats: PassageConfig, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    windows = _BlockWindows(rows, repeats)
    return _merge_min_origins(windows.signature, windows.origin)[:2]


def _extract_excerpts(
    rows: pa.RecordBatch, words: Words, first: np.ndarray, stop: np.ndarray
) -> dict:
    """Return the ``row_key``, ``start`` and ``text`` columns for the word ranges ``[first, stop)``."""
    row, (start, end) = words.text_of(first), words.byte_spans(first, stop)
    data, offsets = unpack(rows["text"], np.uint8)
    texts = [
        data[low:high].tobytes()
        for low, high in zip(offsets[row] + start, offsets[row] + end)
    ]
    return {
        "row_key": rows["row_key"].take(row),
        "start": start,
        "text": pa.array(texts, pa.binary()),
    }


def _find_candidates(
    repeats: PassageConfig, rows: pa.RecordBatch, replies: np.ndarray
) -> pa.Table:
    """Return the candidate passages to verify, each with the source byte span that its windows point to.

    Excerpts with enough votes from all other documents combined, earlier or later, are also returned, with
    an empty source. Any two sliding windows with enough matching min-hashes both fall within such excerpts.
    """
    windows = _BlockWindows(rows, repeats)
    words = windows.words
    replies = replies.reshape(-1, 3)
    _, local_origins, inverse = _merge_min_origins(windows.signature, windows.origin)
    sources, spans, multi_doc = (local_origins + replies)[inverse].T
    matched = np.flatnonzero(sources < windows.origin[:, 0])
    order, groups, votes = merge_intervals(
        sources[matched], windows.first[matched], windows.stop[matched]
    )
    matched = matched[order]
    accepted = votes >= repeats.votes
    first = windows.first[matched[groups]][accepted]
    stop = np.maximum.reduceat(windows.stop[matched], groups)[accepted]
    sources = sources[matched[groups]][accepted]
    spans = spans[matched]
    bounds = (
        np.minimum.reduceat(spans >> 32, groups) << 32
        | np.maximum.reduceat(spans & 0xFFFFFFFF, groups)
    )[accepted]

    low, high, votes = _merge_word_intervals(
        words, windows.first[multi_doc > 0], windows.stop[multi_doc > 0]
    )
    low = low[votes >= repeats.votes]
    high = high[votes >= repeats.votes]
    excerpts = _extract_excerpts(
        rows,
        words,
        np.append(first, low),
        np.append(stop, high) - 1 + repeats.least_words,
    )
    no_source = np.zeros_like(low)
    return pa.table(
        excerpts
        | {
            "source": np.append(sources, no_source),
            "source_span": np.append(bounds, no_source),
        }
    )


def _merge_word_intervals(
    words: Words, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the intervals ``[first, stop)`` within each text, returning their bounds and maximum overlap depth."""
    order, group_starts, max_depth = merge_intervals(words.text_of(first), first, stop)
    return (
        first[order][group_starts],
        np.maximum.reduceat(stop[order], group_starts),
        max_depth,
    )


def _with_source_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``source_text``, extracting each distinct excerpt once regardless of how many candidates reference it."""
    join_keys = ["source", "source_span"]
    excerpt = F.expr(
        "substr(binary(text), (source_span >> 32) + 1, source_span % 4294967296 - (source_span >> 32))"
    )
    sources = (
        candidates.select(join_keys)
        .distinct()
        .join(docs.selectExpr("doc_id AS source", "text"), "source")
    )
    return shuffle_lookup_join(
        candidates,
        store(sources.groupBy(join_keys).agg(F.max(excerpt).alias("source_text"))),
        join_keys,
    )


class _PairSide:
    """One side of a batch of passage pairs. Shingles are keyed by pair, so they only match within their pair."""

    def __init__(self, texts: pa.Array, repeats: PassageConfig):
        self._repeats, self.words = repeats, Words(texts)
        words_left = self.words.room()
        self.starts_shingle = words_left >= repeats.shingle_words
        self.starts_stretch = words_left >= repeats.least_words
        self.shingles = ngram_hashes(
            self.words.hashes(), self.words.offsets, repeats.shingle_words
        )

    @cached_property
    def _keys(self) -> pa.Array:
        return pa.array(
            self.shingles + segment_ids(self.words.offsets).view(np.uint64),
            mask=~self.starts_shingle,
        )

    def similar(self, shared: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window with enough ``shared`` shingles."""
        return (
            _sliding_sums(shared, self._repeats.width) >= self._repeats.least_shared
        ) & self.starts_stretch

    def against(self, other: _PairSide) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word masks of the shingles shared with ``other`` and of the starts of similar windows."""
        shared = pc.is_in(self._keys, other._keys, skip_nulls=True).to_numpy(
            zero_copy_only=False
        )
        return shared, self.similar(shared)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(
        np.append(values, np.zeros(width - 1, values.dtype))
    )
    return prefix_sums[width:] - prefix_sums[:-width]


def _merge_similar_windows(
    words: Words, shared: np.ndarray, similar: np.ndarray, repeats: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge similar windows, trim them to their shared shingles, and return ``[first, stop)`` and similarity."""
    first, stop = find_true_runs(similar)
    first, stop, _ = _merge_word_intervals(words, first, stop - 1 + repeats.width)
    positions = np.flatnonzero(shared)
    low = positions.searchsorted(first)
    high = positions.searchsorted(stop)
    first = positions[low]
    n_shingles = positions[high - 1] - positions[low] + 1
    similarity = (high - low) / (2 * n_shingles - (high - low))
    long_enough = n_shingles >= repeats.width
    return (
        first[long_enough],
        (first + n_shingles + repeats.shingle_words - 1)[long_enough],
        similarity[long_enough],
    )


def _verify_candidates(
    repeats: PassageConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the verified passages, each with the key of the excerpt that contains it."""
    for chunk in iter_chunks(batches, columns=("text", "source_text")):
        target = _PairSide(chunk["text"], repeats)
        source = _PairSide(chunk["source_text"], repeats)
        shared, similar = target.against(source)
        mutual = segment_sums(source.against(target)[1], source.words.offsets) > 0
        first, stop, similarity = _merge_similar_windows(
            target.words,
            shared,
            similar & np.repeat(mutual, target.words.counts),
            repeats,
        )
        row, (start, end) = target.words.text_of(first), target.words.byte_spans(
            first, stop
        )
        excerpt_start = chunk["start"].to_numpy()[row]
        fields = [
            excerpt_start + start,
            excerpt_start + end,
            chunk["source"].take(row),
            similarity,
        ]
        spans = pa.StructArray.from_arrays(fields, fields=list(_PASSAGE_ARROW_TYPE))
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(row),
                "start": excerpt_start,
                "span": spans,
            }
        )


def _merge_postings(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, the minimum document id and total count of each, and the inverse indices."""
    distinct, counts, inverse = add_up(shingles, holders[:, 1:])
    doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(doc_ids, inverse, holders[:, 0])
    return distinct, np.column_stack([doc_ids, counts]), inverse


def _build_postings(
    rows: pa.RecordBatch, side: _PairSide
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.repeat(rows["row_key"].field("doc_id").to_numpy(), side.words.counts)[
        side.starts_shingle
    ]
    return side.shingles[side.starts_shingle], np.column_stack(
        [doc_ids, np.ones_like(doc_ids)]
    )


def _request_postings(
    repeats: PassageConfig, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return _merge_postings(*_build_postings(rows, _PairSide(rows["text"], repeats)))[:2]


def _remaining_shingle_mask(
    rows: pa.RecordBatch, words: Words, repeats: PassageConfig
) -> np.ndarray:
    """Return a per-word mask of the shingles with at least one word outside their excerpt's ``spans``."""
    offsets = unpack(rows["text"], np.uint8)[1]
    positions = np.arange(len(words))
    byte_starts = (
        np.repeat(offsets[:-1], words.counts)
        + words.byte_spans(positions, positions + 1)[0]
    )
    spans = rows["spans"].flatten()
    row = segment_ids(lengths_to_offsets(rows["spans"].value_lengths().to_numpy()))
    bounds = (
        np.stack([spans.field(name).to_numpy() for name in ("start", "end")])
        - rows["start"].to_numpy()[row]
    )
    uncovered = (
        count_covering_intervals(
            *byte_starts.searchsorted(
                offsets[row] + bounds.clip(0, np.diff(offsets)[row])
            ),
            len(positions),
        )
        == 0
    )
    return _sliding_sums(uncovered, repeats.shingle_words) > 0


def _find_unresolved_windows(
    side: _PairSide,
    remaining: np.ndarray,
    matchable: np.ndarray,
    repeats: PassageConfig,
) -> np.ndarray:
    """Return the starts of windows where a source with only ``matchable`` shingles could remove more words."""
    could_match = side.similar(matchable)
    first, stop, _ = _merge_similar_windows(side.words, matchable, could_match, repeats)
    removable = (
        remaining
        & matchable
        & (
            count_covering_intervals(
                first, stop - repeats.shingle_words + 1, len(matchable)
            )
            > 0
        )
    )
    return np.flatnonzero(could_match & (_sliding_sums(removable, repeats.width) > 0))


def _dilate_mask(mask: np.ndarray, words: Words, distance: int) -> np.ndarray:
    """Extend ``mask`` by ``distance`` words in both directions, without crossing text boundaries."""
    positions = np.flatnonzero(mask)
    row = words.text_of(positions)
    first = np.maximum(positions - distance, words.offsets[row])
    return (
        count_covering_intervals(
            first,
            np.minimum(positions + distance + 1, words.offsets[row + 1]),
            len(mask),
        )
        > 0
    )


def _with_log_counts(
    repeats: PassageConfig, rows: pa.RecordBatch, replies: np.ndarray
) -> pa.Table:
    """Add each shingle's log count (``octaves``) and its demand level from unresolved windows (``wanted``).

    Both are stored per word. The log count is ``ceil(log2(count))``, or 0 if no earlier document has the shingle.
    """
    side = _PairSide(rows["text"], repeats)
    shingles, postings = _build_postings(rows, side)
    _, local_stats, inverse = _merge_postings(shingles, postings)
    min_doc_ids, counts = (local_stats + replies.reshape(-1, 2))[inverse].T
    log_counts = np.zeros(len(side.shingles), np.uint8)
    log_counts[side.starts_shingle] = np.ceil(np.log2(counts)) * (
        min_doc_ids < postings[:, 0]
    )
    remaining = _remaining_shingle_mask(rows, side.words, repeats)
    starts = _find_unresolved_windows(side, remaining, log_counts > 0, repeats)
    demand = (
        remaining
        & (log_counts > 0)
        & (
            count_covering_intervals(starts, starts + repeats.width, len(log_counts))
            > 0
        )
    )
    nearby = _dilate_mask(
        demand & (log_counts > _OPEN_REACH),
        side.words,
        repeats.width + repeats.widest_step,
    )
    demand = np.select(
        [demand, nearby & (log_counts > 0)], [_AS_PROBE, _AS_PARTNER]
    ).astype(np.uint8)
    rows = rows.drop_columns("kind").append_column(
        "octaves", pack(log_counts, side.words.offsets)
    )
    return pa.table(rows.append_column("wanted", pack(demand, side.words.offsets)))


def _merge_max_demand(
    shingles: np.ndarray, wishes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, the maximum demand level of each, and the inverse indices."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    max_demand = np.zeros(len(distinct), np.int64)
    np.maximum.at(max_demand, inverse, wishes[:, 0].astype(np.int64))
    return distinct, max_demand[:, None], inverse


def _compute_shingle_demand(
    rows: pa.RecordBatch, side: _PairSide
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _merge_max_demand(
        side.shingles[side.starts_shingle],
        unpack(rows["wanted"], np.uint8)[0][side.starts_shingle, None],
    )


def _request_shingle_demand(
    repeats: PassageConfig, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return _compute_shingle_demand(rows, _PairSide(rows["text"], repeats))[:2]


def _extract_probe_contexts(
    repeats: PassageConfig, rows: pa.RecordBatch, replies: np.ndarray
) -> pa.Table:
    """Extract the text within two window widths of each potential probe, with its requested shingles as ``held``.

    ``due`` is the fanout exponent at which a source becomes eligible. A shingle's earliest source is eligible
    immediately. The rest are sampled by id, doubling per increment, so all are eligible at the shingle's log count.
    """
    side = _PairSide(rows["text"], repeats)
    words = side.words
    log_counts = unpack(rows["octaves"], np.uint8)[0]
    _, local_demand, inverse = _compute_shingle_demand(rows, side)
    demand = np.zeros(len(words), np.uint8)
    demand[side.starts_shingle] = (local_demand[:, 0] + replies)[inverse]
    positions = np.flatnonzero(demand == _AS_PROBE)
    row = words.text_of(positions)
    first = np.maximum(positions - 2 * repeats.width, words.offsets[row])
    stop = np.minimum(
        positions + 2 * repeats.width + repeats.shingle_words, words.offsets[row + 1]
    )
    first, stop, _ = _merge_word_intervals(words, first, stop)
    row = words.text_of(first)
    excerpts = _extract_excerpts(rows, words, first, stop)
    excerpts["start"] += rows["start"].to_numpy()[row]
    excerpts["spans"] = rows["spans"].take(row)
    excerpts["octaves"] = pack(
        log_counts[ranges(first, stop - first)], lengths_to_offsets(stop - first)
    )

    positions = np.flatnonzero(
        (demand > 0) & (count_covering_intervals(first, stop, len(words)) > 0)
    )
    excerpt_ids = first.searchsorted(positions, side="right").view(np.uint64)
    positions = positions[
        np.sort(np.unique(side.shingles[positions] + excerpt_ids, return_index=True)[1])
    ]
    id_hashes = mix64(rows["row_key"].field("doc_id").to_numpy().view(np.uint64))[
        words.text_of(positions)
    ]
    min_fanout = log_counts[positions].astype(np.int64) - np.bitwise_count(
        ~id_hashes & (id_hashes - np.uint64(1))
    )
    min_fanout = np.where(
        demand[positions] == _AS_PROBE, min_fanout, min_fanout.clip(_OPEN_REACH + 1)
    )
    postings = pa.StructArray.from_arrays(
        [side.shingles[positions].view(np.int64), min_fanout], ["shingle", "due"]
    )
    excerpts["held"] = to_list_array(
        postings, np.append(positions.searchsorted(first), len(positions))
    )
    return pa.table(_with_probes(pa.record_batch(excerpts), repeats, _INITIAL_FANOUT))


def _pair_with_partners(
    side: _PairSide,
    log_counts: np.ndarray,
    places: np.ndarray,
    repeats: PassageConfig,
    reach: int,
) -> pa.ListArray:
    """For each excerpt, pair the shingles at ``places`` with their partners, of which a source must contain one.

    If the run of equal log counts around a shingle is shorter than a window, any passage containing it shares
    another shingle within ``widest_step`` of the run's ends. A shingle that needs no partner is paired with itself.
    """
    row = segment_ids(side.words.offsets)
    shingles = side.shingles.view(np.int64)
    run_bounds = run_offsets(log_counts, row)
    run = run_bounds.searchsorted(places, side="right")
    first, stop = run_bounds[run - 1], run_bounds[run]
    needs_partner = (
        (stop - first < repeats.width)
        & (log_counts[places] > _OPEN_REACH)
        & (reach > _OPEN_REACH)
    )
    steps = np.arange(repeats.widest_step)
    neighbors = np.hstack(
        [first[needs_partner, None] - 1 - steps, stop[needs_partner, None] + steps]
    ).ravel()
    probes = np.repeat(places[needs_partner], 2 * len(steps))
    in_bounds = (neighbors >= 0) & (neighbors < len(row))
    probes = probes[in_bounds]
    neighbors = neighbors[in_bounds]
    window_starts = np.flatnonzero(side.similar(log_counts > 0))
    shareable = (log_counts > 0) & (
        count_covering_intervals(window_starts, window_starts + repeats.width, len(row))
        > 0
    )
    is_valid = shareable[neighbors] & (row[neighbors] == row[probes])
    probes = np.append(places, probes[is_valid])
    partners = np.append(
        np.where(needs_partner, _ANY_PARTNER, shingles[places]),
        shingles[neighbors[is_valid]],
    )
    keys = np.stack([partners, shingles[probes], row[probes]])
    keys = keys[:, np.lexsort(keys)]
    partners, shingles, row = keys.take(run_offsets(*keys)[:-1], axis=1)
    pairs = pa.StructArray.from_arrays([shingles, partners], ["shingle", "partner"])
    return to_list_array(pairs, row.searchsorted(np.arange(len(side.words.offsets))))


def _with_probes(
    rows: pa.RecordBatch, repeats: PassageConfig, reach: int
) -> pa.RecordBatch:
    """Add ``probes``, of which a source must match one to remove more text, and their per-word mask ``probed``.

    Each unresolved window contributes its rarest remaining shingles, one more than a source may be missing
    (prefix filtering). The more frequent of these are skipped if no passage is possible without the rarer ones.
    Above ``_OPEN_REACH``, rare shingles near a frequent probe take priority even if their words are already removed.
    """
    side = _PairSide(rows["text"], repeats)
    log_counts = unpack(rows["octaves"], np.uint8)[0]
    remaining = _remaining_shingle_mask(rows, side.words, repeats)
    matchable = log_counts > 0
    starts = _find_unresolved_windows(side, remaining, matchable, repeats)
    ranks = np.where(remaining, log_counts, 255).astype(np.uint64) << np.uint64(
        56
    ) | side.shingles >> np.uint64(8)
    selected = np.zeros(len(ranks), bool)
    max_missing = repeats.width - repeats.least_shared
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        first = starts[offset : offset + _WINDOWS_PER_BATCH, None]
        selected[
            first
            + ranks[first + np.arange(repeats.width)].argpartition(max_missing)[
                :, : max_missing + 1
            ]
        ] = True
    selected, probed = selected & remaining & matchable, np.zeros_like(selected)
    if reach > _OPEN_REACH:
        rare = matchable & (log_counts <= reach - _FANOUT_STEP)
        selected |= rare & _dilate_mask(
            selected & (log_counts > reach), side.words, repeats.width
        )
    for log_count in np.unique(log_counts[selected]):
        probed |= (
            selected
            & (log_counts == log_count)
            & (
                count_covering_intervals(starts, starts + repeats.width, len(matchable))
                > 0
            )
        )
        starts = _find_unresolved_windows(side, remaining, matchable & ~probed, repeats)
    probes = _pair_with_partners(
        side, log_counts, np.flatnonzero(probed), repeats, reach
    )
    return rows.append_column("probes", probes).append_column(
        "probed", pack(probed, side.words.offsets)
    )


def _extend_spans(spans: list[dict], new_spans: list[dict]) -> list[dict]:
    """Return ``spans`` plus the ``new_spans`` that cover additional text, longest first, then by earliest source."""
    for span in sorted(
        new_spans,
        key=lambda span: (
            span["start"] - span["end"],
            span["source_doc_id"],
            span["start"],
        ),
    ):
        covered_end = span["start"]
        for start, end in sorted((other["start"], other["end"]) for other in spans):
            if start <= covered_end:
                covered_end = max(covered_end, end)
        if covered_end < span["end"]:
            spans = [*spans, span]
    return spans


def _update_excerpts(
    repeats: PassageConfig, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``found`` spans to each excerpt and select new probes. Exhausted probes are no longer matchable."""
    for chunk in iter_chunks(batches):
        rows = zip(chunk["spans"].to_pylist(), chunk["found"].to_pylist())
        spans = pa.array(
            [_extend_spans(spans, new_spans or []) for spans, new_spans in rows],
            pa.list_(_PASSAGE_ARROW_TYPE),
        )
        excerpts = chunk.select([*_EXCERPT_KEY, "text"]).append_column("spans", spans)
        log_counts, offsets = unpack(chunk["octaves"], np.uint8)
        exhausted = unpack(chunk["probed"], bool)[0] & (log_counts <= reach)
        excerpts = excerpts.append_column(
            "octaves", pack(log_counts * ~exhausted, offsets)
        )
        yield _with_probes(excerpts, repeats, reach + _FANOUT_STEP)


def _find_unresolved_excerpts(
    corpus: Blocks, excerpts: DataFrame, spans: DataFrame, repeats: PassageConfig
) -> DataFrame:
    """Return the parts of the excerpts that ``spans`` leaves unresolved, along with their potential sources."""
    overlapping = "filter(coalesce(spans, array()), span -> span.end > start AND span.start < start + length(text)) AS spans"
    excerpts = excerpts.join(spans.hint("merge"), "row_key", "left").selectExpr(
        *_EXCERPT_KEY, "text", overlapping
    )
    with workspace(excerpts.sparkSession) as store_result:
        blocks = corpus.derived(excerpts)
        postings = blocks.exchange(partial(_request_postings, repeats), _merge_postings)
        blocks = corpus.derived(
            blocks.revisit(
                partial(_with_log_counts, repeats),
                f"{_EXCERPT_SCHEMA}, wanted binary",
                postings,
            )
        )
        demand = blocks.exchange(
            partial(_request_shingle_demand, repeats), _merge_max_demand
        )
        unresolved = blocks.revisit(
            partial(_extract_probe_contexts, repeats), _UNRESOLVED_SCHEMA, demand
        )
        return store_result(unresolved.dropDuplicates(_EXCERPT_KEY))


def _index_sources_by_probe(
    holders: DataFrame, probes: DataFrame, reach: int
) -> DataFrame:
    """Index the source excerpts eligible at this fanout by the join keys ``shingle`` and ``partner``."""
    if reach <= _OPEN_REACH:
        return holders.filter(F.col("due") <= reach).selectExpr(
            "holder", "shingle", "shingle AS partner"
        )
    roles = (
        probes.selectExpr(
            "posexplode(array_distinct(array(shingle, partner))) AS (role, shingle)"
        )
        .groupBy("shingle")
        .agg(F.expr("min(role) = 0 AS is_probe"), F.expr("max(role) = 1 AS is_partner"))
    )
    return (
        holders.join(roles, "shingle")
        .groupBy("holder")
        .agg(
            F.expr(
                f"collect_list(shingle) FILTER (WHERE is_probe AND due <= {reach}) AS probes"
            ),
            F.expr("collect_list(shingle) FILTER (WHERE is_partner) AS partners"),
        )
        .withColumn(
            "partners",
            F.expr(
                f"if(size(partners) > {_LISTED_PARTNERS}, array({_ANY_PARTNER}L), partners)"
            ),
        )
        .selectExpr("holder", "partners", "explode(probes) AS shingle")
        .selectExpr(
            "holder",
            "shingle",
            "explode(array_union(partners, array(shingle))) AS partner",
        )
    )


def _iter_additional_spans(
    excerpts: DataFrame, repeats: PassageConfig
) -> Iterator[DataFrame]:
    """Compare unresolved excerpts with a growing sample of sources per probe, yielding ``spans`` after each round.

    Duplicates resolve against the first few sources, avoiding an all-pairs comparison. The rest check every source.
    """
    source_key = "struct(row_key, start) AS holder"
    postings = excerpts.selectExpr(source_key, "inline(held)")
    sources = excerpts.selectExpr(
        source_key, "row_key.doc_id AS source", "text AS source_text"
    )
    pending = excerpts.filter("size(probes) > 0").drop("held")
    reach = _INITIAL_FANOUT
    while not pending.isEmpty():
        probes = pending.selectExpr(*_EXCERPT_KEY, "inline(probes)")
        pairs = probes.join(
            _index_sources_by_probe(postings, probes, reach).hint("merge"),
            ["shingle", "partner"],
        )
        pairs = store(
            pairs.filter("holder.row_key.doc_id < row_key.doc_id")
            .select(*_EXCERPT_KEY, "holder")
            .distinct()
        )
        targets = pairs.join(
            pending.select(*_EXCERPT_KEY, "text").hint("merge"), _EXCERPT_KEY
        )
        text_pairs = shuffle_lookup_join(
            targets, sources, "holder", hot_keys=HotKeys(pairs, "holder")
        )
        new_spans = (
            text_pairs.mapInArrow(
                partial(_verify_candidates, repeats), _VERIFIED_SPAN_SCHEMA
            )
            .groupBy(*_EXCERPT_KEY, F.struct("span.start", "span.end"))
            .agg(F.min("span").alias("span"))
            .groupBy(_EXCERPT_KEY)
            .agg(F.collect_list("span").alias("found"))
        )
        joined = pending.drop("probes").join(
            new_spans.hint("merge"), _EXCERPT_KEY, "left"
        )
        updated = store(
            joined.mapInArrow(
                partial(_update_excerpts, repeats, reach), _COMPARED_SCHEMA
            )
        )
        yield updated.select("row_key", "spans")
        pending = updated.filter("size(probes) > 0")
        reach = reach + _FANOUT_STEP


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[str, list[dict]]:
    """Remove the pre-sorted byte ``spans``. Return the remaining text and the spans merged per source, in code points."""
    passages, last_by_source, parts, position = [], {}, [], 0
    for span in spans:
        parts.append(text[position : span["start"]])
        position = max(position, span["end"])
        if (previous := last_by_source.get(span["source_doc_id"])) and previous[
            "end"
        ] >= span["start"]:
            previous["end"] = max(previous["end"], span["end"])
            previous["similarity"] = min(previous["similarity"], span["similarity"])
        else:
            passages.append(span)
            last_by_source[span["source_doc_id"]] = span
    char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    passages = [
        span | {"start": char_offsets[span["start"]], "end": char_offsets[span["end"]]}
        for span in passages
    ]
    return b"".join([*parts, text[position:]]).decode(errors="replace"), passages


def _rewrite_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"].to_pylist()
        )
        texts, passages = zip(
            *(
                _remove_spans(text, spans) if spans else (text, [])
                for text, spans in rows
            )
        )
        texts = pa.array(texts, pa.binary()).view(pa.string())
        removed_chars = pc.subtract(
            pc.utf8_length(chunk["text"]), pc.utf8_length(texts)
        ).cast(pa.int64())
        passages = pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE))
        yield pa.record_batch(
            [chunk["doc_id"], removed_chars, passages, texts],
            ["doc_id", "removed", "passages", "text"],
        )


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id``, ``removed_chars``, removed ``passages`` and remaining ``text`` per row.

    A passage is kept in the document with the smallest id. Each has ``start`` and exclusive ``end`` in code
    points, ``source_doc_id`` and ``similarity``; passages from different sources may overlap. Words are split
    on ASCII whitespace, with A to Z lowercased. Texts are searched in full regardless of length.

    Only duplicates across different ids count, so rows with the same id are never deduplicated against each
    other. Rows with a null id are excluded from matching and keep their text. Null text becomes an empty
    string. Other columns are ignored, and empty input returns no rows.
    """
    docs = select_id_and_text(docs, row_key(docs))
    with workspace(docs.sparkSession) as store_result:
        blocks = Blocks.of(docs.filter("doc_id IS NOT NULL"))
        origins = blocks.exchange(
            partial(_request_origins, repeats), _merge_min_origins
        )
        candidates = store(
            blocks.revisit(
                partial(_find_candidates, repeats), _CANDIDATE_SCHEMA, origins
            )
        )
        pairs = _with_source_texts(candidates.filter("source_span > 0"), docs)
        verified = pairs.mapInArrow(
            partial(_verify_candidates, repeats), _VERIFIED_SPAN_SCHEMA
        )
        matches = store(
            verified.groupBy("row_key").agg(F.collect_set("span").alias("spans"))
        )
        unresolved = _find_unresolved_excerpts(
            blocks, candidates.filter("source_span = 0"), matches, repeats
        )
        for additional_spans in _iter_additional_spans(unresolved, repeats):
            matches = matches.union(additional_spans)
        matches = matches.select("row_key", F.explode("spans").alias("span"))
        spans = store_result(
            matches.groupBy("row_key").agg(
                F.sort_array(F.collect_set("span")).alias("spans")
            )
        )
    schema = f"doc_id bigint, removed_chars bigint, passages array<{_PASSAGE_SQL_TYPE}>, text string"
    return (
        docs.join(spans, "row_key", "left")
        .drop("row_key")
        .mapInArrow(_rewrite_texts, schema)
    )
