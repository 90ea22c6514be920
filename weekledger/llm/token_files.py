"""Write a corpus as compressed token ids, and read it back in full or by document id.

The output folder holds token files (see :mod:`weekledger.llm.seekable`) and a Parquet table
``manifest`` with one row per file. Executors access the folder through ``pyarrow.fs``, so it may be
a shared mount or an ``hdfs://``, ``s3://`` or ``gs://`` URI.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.llm.arrays import lengths_to_offsets, pack, run_offsets
from weekledger.llm.corpus import select_id_and_text
from weekledger.llm.seekable import TokenFileReader, TokenFileWriter
from weekledger.llm.text import iter_chunks
from weekledger.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, TokenEncoder
from weekledger.operators.sequences import with_running_aggregates
from weekledger.storage import FileSystem, materialize

_MANIFEST_SCHEMA = "file string, task bigint, part bigint, min_doc_id bigint, max_doc_id bigint, n_docs bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(
    documents: Iterator[tuple[int | None, np.ndarray]],
    folder: str,
    file_name: str,
    target_tokens: int,
    id_bytes: int,
    level: int,
) -> TokenFileWriter:
    """Write documents until ``target_tokens`` is reached. The commit is atomic, so a task retry just overwrites the file."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        writer = TokenFileWriter(stream, id_bytes, level)
        for doc_id, token_ids in documents:
            writer.add(doc_id, token_ids)
            if writer.n_tokens >= target_tokens:
                break
        writer.finish()
    filesystem.move(temp_path, f"{path}/{file_name}")
    return writer


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    tokens_per_file: int = 1 << 26,
    level: int = 1,
) -> DataFrame:
    """Encode the documents and write them to a new ``folder`` in ascending order of ``doc_id``.

    Returns the manifest, with each file's ``doc_id`` range, ``n_docs``, ``n_tokens`` and ``start``
    (the number of tokens in all preceding files). The manifest is written last, so a folder without
    one is incomplete and may be rewritten; a complete folder raises ``FileExistsError``.

    A null or empty text is stored as just the end token, and a document is never split across files.
    Null ids sort first. Rows with duplicate ids are all stored, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.names(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.make_folder(folder)
    folder_uri = filesystem.address(folder)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    broadcast_encoder = encoder.broadcast(spark)

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            token_ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            yield from zip(
                chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = encode_documents(batches)
        for file_index, first_doc in enumerate(documents):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}.zst"
            writer = _write_file(
                chain([first_doc], documents),
                folder_uri,
                file_name,
                tokens_per_file,
                id_bytes,
                level,
            )
            doc_ids = pa.array(writer.doc_ids, pa.int64())
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "task": [partition_id],
                    "part": [file_index],
                    "min_doc_id": [pc.min(doc_ids)],
                    "max_doc_id": [pc.max(doc_ids)],
                    "n_docs": [len(doc_ids)],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_stats = materialize(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest = with_running_aggregates(
        file_stats, [], "task", ["part"], {"through": "n_tokens"}
    ).selectExpr(
        "file",
        "min_doc_id",
        "max_doc_id",
        "n_docs",
        "n_tokens",
        "through - n_tokens AS start",
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read_file(
    reader: TokenFileReader, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(reader.doc_ids, pa.int64())
    lengths = np.diff(reader.starts)
    frames = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids)))
    )
    for start, stop in pairwise(
        run_offsets(reader.starts[frames] // _TOKENS_PER_BATCH)
    ):
        batch_frames = frames[start:stop]
        token_ids = np.concatenate(
            [reader.read(frame) for frame in batch_frames.tolist()], dtype=ID_TYPE
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(batch_frames),
                "start": token_offset + reader.starts[batch_frames],
                "n_tokens": lengths[batch_frames],
                "ids": pack(token_ids, lengths_to_offsets(lengths[batch_frames])),
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents from a folder of token files, or only those matching ``doc_ids``.

    Files are pruned by their ``doc_id`` range, and only the requested frames are decompressed.
    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``.
    A frame checksum mismatch fails the job.
    """
    folder_uri = FileSystem(spark, folder).address(folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def should_read_file(entry: dict) -> bool:
        if requested_ids is None or entry["min_doc_id"] is None:
            return requested_ids is None
        return requested_ids.searchsorted(
            entry["min_doc_id"]
        ) < requested_ids.searchsorted(entry["max_doc_id"], side="right")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(folder_uri)
        for entry in filter(
            should_read_file,
            chain.from_iterable(batch.to_pylist() for batch in batches),
        ):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _read_file(
                    TokenFileReader(stream), entry["start"], requested_ids
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
