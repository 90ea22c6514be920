"""Token ids are preserved by per-word encoding, seekable token files and sequence packing."""

import io
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    make_dataframe,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
)
from weekledger.llm import tokens
from weekledger.llm.packing import (
    TournamentTree,
    pack_documents,
    build_padded_sequences,
)
from weekledger.llm.queries import TOKENIZER, packing_plan, token_file_index
from weekledger.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from weekledger.llm.token_files import read_token_files, write_token_files
from weekledger.llm.tokens import TokenEncoder, tokenizer_path


@cache
def encoder(name: str = TOKENIZER) -> TokenEncoder:
    return TokenEncoder(tokenizer_path(name), end_id=2)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int = 2, name: str = TOKENIZER
) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()


def assert_encoding_matches_reference(texts: list[str], name: str = TOKENIZER) -> None:
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name=name) for text in texts
    ]


EDGE_CASE_STRINGS = st.sampled_from(
    [" ", "\n", "'s", "'", "Σ", "́", " ", " ", "<|endoftext|>", "1", "Ab", "İ"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_STRINGS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert_encoding_matches_reference(texts)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    assert_encoding_matches_reference(
        ["two  spaces\nand a line", "", " lead"], "byte_bpe_50k.json"
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert_encoding_matches_reference([random_text(seed, 3000)])


def test_frequent_word_is_encoded_once_when_rare_words_overflow_cache(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    token_encoder = TokenEncoder(tokenizer_path(TOKENIZER), end_id=2)
    encoded_words = []
    original_encode_words = token_encoder._encode_words
    monkeypatch.setattr(
        token_encoder,
        "_encode_words",
        lambda words: encoded_words.extend(words) or original_encode_words(words),
    )
    for seed in range(20):
        text = f"{random_text(seed, 50)} déjà-vu"
        assert token_encoder.encode(pa.array([text]))[
            0
        ].tobytes() == reference_token_ids(text)
    assert encoded_words.count("déjà-vu") == 1


@settings(deadline=None)
@given(
    st.lists(st.from_regex(r"[A-Za-z]{0,12}[,.;:!?']{0,2}", fullmatch=True)).map(
        " ".join
    )
)
def test_plain_word_encoding_matches_full_tokenizer(text):
    assert encoder()._takes_plain_words
    assert_encoding_matches_reference([text])


def make_small_token_file() -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4, level=1)
    for doc_id, ids in ((7, range(100)), (None, [70_000]), (9, range(50))):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_standard_zstd_reader_returns_raw_token_ids():
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u4").tolist() == [*range(100), 70_000, *range(50)]


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    # Deliberately corrupt the token id in the second document.
    corrupted = make_small_token_file().replace(
        (70_000).to_bytes(4, "little"), (70_001).to_bytes(4, "little")
    )
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert (reader.doc_ids, reader.starts.tolist()) == (
        [7, None, 9],
        [0, 100, 101, 151],
    )
    assert reader.read(2).tolist() == list(range(50))
    with pytest.raises(CorruptTokenFileError, match="checksum"):
        reader.read(1)
    for truncated in (make_small_token_file()[:-1], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = make_edge_case_documents() + [
        (doc_id, random_text(doc_id, 40)) for doc_id in range(60, 0, -1)
    ]
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        make_dataframe(spark, docs), output_dir, encoder(), tokens_per_file=500
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert manifest_df.count() > 8
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, reference_token_ids(text)) for doc_id, text in docs],
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    with pytest.raises(FileExistsError):
        write_token_files(make_dataframe(spark, docs), output_dir, encoder())
    # Corrupt a file containing none of the requested documents to verify that it is skipped.
    (
        tmp_path
        / "token files"
        / manifest_df.filter("30 BETWEEN min_doc_id AND max_doc_id").first().file
    ).write_bytes(b"")
    requested_rows = read_token_files(spark, output_dir, [5, 9008, 777]).collect()
    assert_same_rows(requested_rows, [row for row in actual if row.doc_id in (5, 9008)])


def test_sample_corpus_index_matches_reference_encoding(spark, small_tables):
    docs = [
        (doc_id, reference_token_ids(text))
        for doc_id, text in sorted(
            read_sample_rows(small_tables, "documents", "doc_id", "text")
        )
    ]
    starts = accumulate((len(ids) // 4 for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert_same_rows(token_file_index(spark, small_tables).collect(), expected)


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(len(sizes), 16)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        first_fit = next(i for i, load in enumerate(bin_loads) if load + size <= 16)
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def expected_pieces(docs: list, capacity: int, end_id: int) -> list[tuple]:
    return [
        (doc_id, start, ids[4 * start : 4 * (start + capacity)], len(ids) // 4)
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, end_id)) for doc_id, text in docs
        )
        for start in range(0, len(ids) // 4, capacity)
    ]


def check_contiguous_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    docs = (
        make_edge_case_documents(20_000)
        + [(1, "a hot row")] * 100
        + [(2 + n, random_text(n, 3 * n)) for n in range(80)]
    )
    packed_df = pack_documents(
        make_dataframe(spark, docs), encoder(), capacity=256, group_bytes=40_000
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [(row.doc_id, row.start, row.ids, row.doc_tokens) for row in pieces],
        expected_pieces(docs, 256, 2),
    )
    assert len({row.sequence_id >> 32 for row in pieces if row.doc_id == 9006}) > 3

    sequences = check_contiguous_sequences(pieces, 256)
    padded_rows = build_padded_sequences(packed_df, 256, pad_id=7).collect()
    assert len(padded_rows) == len(sequences)
    for row in padded_rows:
        sequence_pieces = sequences[row.sequence_id]
        assert row.ids == b"".join(
            piece.ids for piece in sequence_pieces
        ) + b"\7\0\0\0" * (256 - row.n_tokens)
        assert row.boundaries == [piece.offset for piece in sequence_pieces]


def test_sample_corpus_packs_with_little_padding(spark, small_tables):
    pieces = packing_plan(spark, small_tables).collect()
    expected = expected_pieces(
        read_sample_rows(small_tables, "documents", "doc_id", "text"), 2048, 1
    )
    assert_same_rows(
        [(row.doc_id, row.start, row.ids_crc32, row.doc_tokens) for row in pieces],
        [
            (doc_id, start, zlib.crc32(ids), doc_tokens)
            for doc_id, start, ids, doc_tokens in expected
        ],
    )
    assert sum(row.length for row in pieces) > 0.98 * 2048 * len(
        check_contiguous_sequences(pieces, 2048)
    )


def test_empty_table_produces_no_files_or_pieces(spark, tmp_path):
    assert (
        write_token_files(make_dataframe(spark, []), str(tmp_path), encoder()).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(make_dataframe(spark, []), encoder()).collect() == []
