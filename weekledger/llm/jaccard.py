"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Under any global token ordering, two similar sets share at least one prefix token. The first ordering,
by ascending document frequency, buckets the sets by prefix token. A candidate pair from a bucket must
also share a prefix token under every other ordering before its full intersection is computed.

To avoid comparing all pairs of duplicates, identical sets are deduplicated first. Each bucket is then
compared against one pivot, and the remaining pairs are checked only if their sets are not yet connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.arrays import mix64, segment_sums
from weekledger.llm.blocks import Blocks, add_up
from weekledger.llm.components import connected_components
from weekledger.llm.corpus import ROW_KEY_TYPE, select_id_and_text, row_key
from weekledger.llm.scratch import store, workspace
from weekledger.llm.text import Words, ngram_hashes
from weekledger.operators.joins import HotKeys, lookup_join, shuffle_lookup_join
from weekledger.storage import materialize, materialize_with_metrics

# Performance tuning only: these affect how candidate pairs are processed, never the result.
PIVOT_PASSES = 4
TILE = 512

_SETS_SCHEMA = f"row_key {ROW_KEY_TYPE}, size bigint, digest binary, shared array<bigint>, prefixes array<array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent`` %."""

    percent: int = 80
    shingle_words: int = 5
    orders: int = 3

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and orders at least 1"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of each size must share with any match."""
        return -(-sizes * self.percent // 100)

    def reached(self, overlap: str, size: str, other_size: str) -> Column:
        """Return whether the overlap meets the threshold for these set sizes. All arguments are SQL expressions."""
        return F.expr(
            f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({size} + {other_size})"
        )


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, each text's set as sorted indices into them, and the set offsets."""
    words = Words(texts)
    starts = np.flatnonzero(
        words.room() >= np.repeat(np.minimum(words.counts, width), words.counts)
    )
    shingles, indices = np.unique(
        ngram_hashes(words.hashes(), words.offsets, width)[starts], return_inverse=True
    )
    members = np.unique_counts(words.text_of(starts) << 32 | indices).values
    return (
        shingles,
        members & 0xFFFFFFFF,
        members.searchsorted(np.arange(len(texts) + 1) << 32),
    )


def _count_document_frequencies(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    shingles, members, _ = _shingle_sets(rows["text"], similarity.shingle_words)
    return shingles, np.bincount(members)


def _order_sets(
    similarity: SimilarityConfig, rows: pa.RecordBatch, elsewhere: np.ndarray
) -> pa.Table:
    """Sort each set by document frequency and compute its prefixes under the other orderings.

    The other orderings permute shingles of similar frequency. Shingles unique to one text sort first in
    every ordering and cannot match, so they are dropped. A set whose prefix contains only such shingles
    has no match, and only its size is retained.
    """
    shingles, members, offsets = _shingle_sets(rows["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    frequencies = np.bincount(members) + elsewhere
    prefix_lengths = (
        segment_sums(frequencies[members] > 1, offsets)
        - similarity.least_overlap(sizes)
        + 1
    )
    digests, sorted_tokens, prefixes = ([None] * len(rows) for _ in range(3))
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        indices = members[offsets[row] : offsets[row + 1]]
        digests[row] = xxhash.xxh3_128_digest(shingles[indices].tobytes())
        indices = indices[frequencies[indices] > 1]
        tokens, freq_bins = (
            shingles[indices].view(np.int64),
            np.frexp(frequencies[indices])[1] // 3,
        )
        sorted_tokens[row] = tokens[np.argsort(frequencies[indices], kind="stable")]
        orders = (
            np.lexsort([mix64(shingles[indices], seed), freq_bins])
            for seed in range(1, similarity.orders)
        )
        prefixes[row] = [tokens[order[: prefix_lengths[row]]] for order in orders]
    return pa.table(
        {
            "row_key": rows["row_key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(sorted_tokens, pa.list_(pa.int64())),
            "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int64()))),
        }
    )


def _build_members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its set digest, and the distinct sets that may have a match, each with a unique id."""
    blocks = Blocks.of(select_id_and_text(docs, row_key(docs)))
    frequencies = blocks.exchange(
        partial(_count_document_frequencies, similarity), add_up
    )
    members = store(
        blocks.revisit(partial(_order_sets, similarity), _SETS_SCHEMA, frequencies)
    )
    first_row = F.expr(
        "min(struct(row_key.doc_id IS NULL AS nameless, row_key)) AS first"
    )
    set_columns = (
        F.any_value(column).alias(column) for column in ("size", "shared", "prefixes")
    )
    sets = (
        members.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_row, *set_columns)
    )
    return members.select("row_key", "size", "digest"), store(
        sets.withColumn("id", F.monotonically_increasing_id())
    )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per prefix token. ``rest`` is the maximum overlap of a pair that shares no earlier token."""
    prefix = f"slice(shared, 1, size(shared) - (size * {similarity.percent} + 99) DIV 100 + 1)"
    exploded = sets.selectExpr(
        "id", "size", "size(shared) AS rest", f"posexplode({prefix}) AS (place, token)"
    )
    return exploded.selectExpr("token", "id", "size", "rest - place AS rest")


def _find_candidate_buckets(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return the buckets that span multiple components, and the number of candidate pairs remaining in them.

    ``main`` is a bucket's largest component. Its ``pivot`` is the set with the smallest fraction of
    rarer shingles, which among near-duplicates is the one closest to the original.
    """
    buckets = (
        postings.groupBy("token", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.expr(
                "max(struct(rest / size AS centrality, id, size, rest, component)) AS pivot"
            ),
        )
        .groupBy("token")
        .agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max_by("component", "members").alias("main"),
            F.min("smallest").alias("smallest"),
            F.max("pivot").alias("pivot"),
        )
        .filter("outsiders > 0")
    )
    buckets, metrics = materialize_with_metrics(
        buckets, F.expr("sum(double(outsiders) * (members - 1)) AS pairs")
    )
    return buckets, int(metrics["pairs"] or 0)


def _filter_candidate_postings(
    postings: DataFrame, buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the postings in these buckets that could meet the threshold against their bucket's smallest set."""
    return materialize(
        lookup_join(postings, buckets, "token").filter(
            similarity.reached("rest", "size", "smallest")
        )
    )


def _pairs_with_pivots(
    contenders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    can_match = similarity.reached("least(rest, pivot.rest)", "size", "pivot.size")
    return (
        contenders.filter("component != pivot.component")
        .filter(can_match)
        .selectExpr("id", "pivot.id AS other_id")
    )


def _pairs_across_components(
    contenders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate each bucket's cross-component candidate pairs, splitting the join into tiles of bounded size."""

    def assign_tile(count_col: str) -> Column:
        return F.expr(f"pmod(xxhash64(id), {count_col} DIV {TILE} + 1)")

    def explode_tiles(count_col: str) -> Column:
        return F.expr(f"explode(sequence(0L, {count_col} DIV {TILE}))")

    left = contenders.filter("component != main").select(
        "*",
        assign_tile("outsiders").alias("across"),
        explode_tiles("members").alias("down"),
    )
    other = F.struct("id", "size", "rest", "component").alias("other")
    right = contenders.select(
        "token",
        other,
        explode_tiles("outsiders").alias("across"),
        assign_tile("members").alias("down"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows replicated per tile, and a broadcast
    # join would not distribute the tiles across tasks.
    return (
        left.join(right.hint("merge"), ["token", "across", "down"])
        .filter("other.component = main OR other.component < component")
        .filter(similarity.reached("least(rest, other.rest)", "size", "other.size"))
        .selectExpr("id", "other.id AS other_id")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the remaining prefix filters and the exact Jaccard check, with overlap and sizes."""
    pairs = materialize(
        pairs.selectExpr(
            "greatest(id, other_id) AS id", "least(id, other_id) AS other_id"
        ).distinct()
    )
    left = sets.select("id", "size", "shared", "prefixes")
    right = left.toDF(*(f"other_{column}" for column in left.columns))
    prefix_filter = "forall(zip_with(prefixes, other_prefixes, (a, b) -> size(array_intersect(a, b))), common -> common > 0)"
    hot_keys = HotKeys(pairs, "id", "other_id")
    return store(
        shuffle_lookup_join(
            shuffle_lookup_join(pairs, left, "id", hot_keys=hot_keys),
            right,
            "other_id",
            hot_keys=hot_keys,
        )
        .withColumn(
            "overlap",
            F.expr(
                f"if({prefix_filter}, size(array_intersect(shared, other_shared)), 0)"
            ),
        )
        .select("id", "other_id", "overlap", "size", "other_size")
    ).filter(similarity.reached("overlap", "size", "other_size"))


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return materialize(
        joined.withColumn("component", F.coalesce("root", "id")).drop("root")
    )


def _find_component_roots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets' connected component roots. Pivot passes run while candidate pairs outnumber the sets."""
    postings = _build_postings(sets, similarity).withColumn("component", F.col("id"))
    roots = sets.selectExpr("id AS node", "id AS root").limit(0)
    max_pairs = sets.count()
    for iteration in range(PIVOT_PASSES + 1):
        buckets, n_pairs = _find_candidate_buckets(postings)
        if not n_pairs:
            break
        candidates = _filter_candidate_postings(postings, buckets, similarity)
        is_last = n_pairs <= max_pairs or iteration == PIVOT_PASSES
        pairs = (_pairs_across_components if is_last else _pairs_with_pivots)(
            candidates, similarity
        )
        roots = connected_components(
            roots.union(_verified(pairs, sets, similarity).select("id", "other_id"))
        )
        if is_last:
            break
        postings = _with_components(
            candidates.filter("id != pivot.id AND members > 2").select(
                postings.columns
            ),
            roots,
        )
    return roots


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, its set size, and the key of its group's canonical (first) row."""
    with workspace(docs.sparkSession) as persist_result:
        members, sets = _build_members_and_sets(docs, similarity)
        labelled = _with_components(
            sets.select("id", "digest", "first"),
            _find_component_roots(sets, similarity),
        )
        canonical_keys = materialize(
            labelled.groupBy("component").agg(F.min("first").row_key.alias("leader"))
        )
        digest_lookup = materialize(
            lookup_join(labelled, canonical_keys, "component").select(
                "digest", "leader"
            )
        )
        grouped = lookup_join(
            members.filter("digest IS NOT NULL"), digest_lookup, "digest"
        ).select("row_key", "size", "leader")
        return persist_result(
            grouped.union(
                members.filter("digest IS NULL").select("row_key", "size", "row_key")
            )
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    The similarity threshold is inclusive. A text shorter than a shingle counts as one shingle, long
    texts are not truncated, and a text that is null or has no words matches nothing.

    Each row is a separate document, so duplicate rows match like any other duplicate texts. A group's
    id is null only if all its ids are null. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, similarity)
    return groups.selectExpr(
        "row_key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated even if the text is null or empty.
    """
    canonical_keys = (
        _assign_groups(docs, similarity).filter("row_key = leader").select("row_key")
    )
    keyed = docs.select(row_key(docs), F.struct("*").alias("document")).dropDuplicates(
        ["row_key"]
    )
    return keyed.join(canonical_keys.distinct(), "row_key", "left_semi").select(
        "document.*"
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct sets: their first rows' ``doc_id`` and ``other_doc_id``, and ``jaccard``.

    Any other row with the same set is paired only with that set's first row, with a similarity of 1.
    The output is quadratic in the number of near-duplicates; :func:`near_duplicate_groups` avoids this.
    """
    with workspace(docs.sparkSession) as persist_result:
        members, sets = _build_members_and_sets(docs, similarity)
        postings = _build_postings(sets, similarity).withColumn(
            "component", F.col("id")
        )
        candidates = _filter_candidate_postings(
            postings, _find_candidate_buckets(postings)[0], similarity
        )
        matches = _verified(
            _pairs_across_components(candidates, similarity), sets, similarity
        )
        doc_ids = sets.select("id", "first.row_key.doc_id")
        hot_keys = HotKeys(matches, "id", "other_id")
        doc_pairs = lookup_join(matches, doc_ids, "id", hot_keys=hot_keys)
        doc_pairs = lookup_join(
            doc_pairs,
            doc_ids.toDF("other_id", "other_doc_id"),
            "other_id",
            hot_keys=hot_keys,
        )
        sorted_ids = F.sort_array(F.array("doc_id", "other_doc_id"))
        jaccard = F.expr("overlap / (size + other_size - overlap) AS jaccard")
        near_dups = doc_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_doc_id"), jaccard
        )
        exact_dups = lookup_join(
            members, sets.select("digest", "first"), "digest"
        ).filter("row_key != first.row_key")
        return persist_result(
            near_dups.union(
                exact_dups.selectExpr(
                    "first.row_key.doc_id", "row_key.doc_id AS copy", "1D"
                )
            )
        )
