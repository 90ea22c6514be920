"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import pickle
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weekledger.llm.arrays import to_list_array
from weekledger.llm.text import Words

# Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

ENCODING_CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 2000
_SPACING_PROBE = " It's 12  o'clock,\tsaid\nthe\r\nÉlan - (really) .\v\f\u0301x "
_PUNCTUATION = ",.;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-z]*[{_PUNCTUATION}]?$"
_PLAIN_PROBE = [
    word + mark
    for word in ("", "a", "It", "QUICKLY", "zxqVwjk")
    for mark in ("", *_PUNCTUATION)
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class _PickledByValue:
    """Unpickles as the wrapped object even where its class is not installed. Broadcasts use plain pickle."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class TokenEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer is loaded on the driver and shipped to the executors. If it ignores whitespace,
    each distinct word is encoded once and cached, which is many times faster.
    When the cache is full, the least frequently used words are evicted.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.largest_id: int = max(end_id, *self._tokenizer.get_vocab().values())
        probe_ids = self._tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids
        self._by_word = (
            probe_ids
            == self._encode_words(_SPACING_PROBE.split()).flatten().to_pylist()
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._takes_plain_words = (
            self._by_word
            and not any(
                re.match(_PLAIN_WORD_PATTERN, token.content) for token in added_tokens
            )
            and self._encode_plain(_PLAIN_PROBE) == self._encode_words(_PLAIN_PROBE)
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def broadcast(self, spark: SparkSession) -> Broadcast[TokenEncoder]:
        """Broadcast the encoder so each Python worker holds one copy and reuses its word cache across tasks."""
        return spark.sparkContext.broadcast(_PickledByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = Words(texts, lower=False)
            encoded = self._recall(words.vocabulary).take(words.codes)
            offsets = encoded.offsets.to_numpy()[words.offsets]
        else:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            encoded = pa.array(
                [np.array(encoding.ids, ID_TYPE) for encoding in encodings],
                pa.list_(pa.uint32()),
            )
            offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return token_ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _make_room(self) -> None:
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 2 // 3
            ]
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices] // 2

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        self._make_room()
        # Build the hash table from the requested words and probe it with the much larger cache.
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._takes_plain_words
        encoded = [self._ids]
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_words),
        ):
            strings = [
                word.decode(errors="replace")
                for word in words.take(indices).to_numpy(zero_copy_only=False)
            ]
            batches = (
                strings[start : start + _WORDS_PER_CALL]
                for start in range(0, len(strings), _WORDS_PER_CALL)
            )
            encoded += map(encode, batches)

        misses = np.append(misses[is_plain], misses[~is_plain])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words.take(misses)]
        ), pa.concat_arrays(encoded)
        self._uses = np.append(
            self._uses + (request_indices >= 0), np.ones(len(misses), np.int32)
        )
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode words of ASCII letters and an optional trailing punctuation mark.

        Calls the model directly, because normalization would cost more than the tokenization itself.
        """
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        offsets = [0]
        punctuation_ids = {
            mark: [token.id for token in tokenize(mark)] for mark in _PUNCTUATION
        }
        for word in words:
            if letters := word.rstrip(_PUNCTUATION):
                token_ids += [token.id for token in tokenize(letters.lower())]
            token_ids += punctuation_ids.get(word[-1:], ())
            offsets.append(len(token_ids))
        return to_list_array(pa.array(token_ids, pa.uint32()), offsets)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return to_list_array(pa.array(encoding.ids, pa.uint32()), offsets)
