"""Store token IDs on disk for training jobs that need random access to documents.

A directory holds *shards* and a ``manifest`` table that lists them in document order. A shard is a
seekable Zstandard file with one frame per document, holding its token IDs as little-endian unsigned
integers. The shard's metadata is JSON with the integer ``width`` in bytes and the frames' ``doc_ids``.
"""

import io
import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldtally.llm.chunks import CHUNK_BYTES, in_chunks
from fieldtally.llm.documents import DOC_KEY, select_keyed_texts
from fieldtally.llm.seekable import FrameReader, FrameWriter
from fieldtally.llm.tokenizing import TokenEncoder
from fieldtally.sinks.versioned import publish, read_published
from fieldtally.sizing import tasks_for
from fieldtally.storage import HadoopPath, new_file, open_file

SHARD_TOKENS = 2**27
_MAX_SHARD_DOCUMENTS = 2**20

_MANIFEST_SCHEMA = "file_path string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame,
    directory: str,
    encoder: TokenEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize all documents, write them in ascending ID order, and return the manifest.

    Null or empty text is encoded as just the end token. Duplicate rows are kept, rows with the same ID are
    ordered by text hash, and null IDs sort first. A document is never split across shards.

    Texts are shuffled once by range partitioning, which also spreads out rows with the same ID, and are
    encoded by the task that writes them. Shards are renamed into place in a per-run directory and the
    manifest is committed last, so readers never see partial output from a retried task or an aborted run.
    """
    root = HadoopPath(docs.sparkSession, directory).location
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(tasks_for(docs), *DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    shards = sorted_docs.mapInArrow(
        partial(_write_shards, root, f"run-{uuid4().hex}", encoder, shard_tokens),
        _MANIFEST_SCHEMA,
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("file_path")) - col("n_tokens")
    return publish(shards.withColumn("start", token_offset), f"{directory}/manifest")


def read_token_files(
    spark: SparkSession, directory: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` (little-endian uint32).

    If ``doc_ids`` is given, other shards are pruned and only the matching frames are read. A checksum
    mismatch raises ``DamagedFile``.
    """
    manifest = read_published(spark, f"{directory}/manifest")
    read_partition = partial(
        _read_shards,
        HadoopPath(spark, directory).location,
        None if doc_ids is None else sorted(doc_ids),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _write_shards(
    root: str,
    run: str,
    encoder: TokenEncoder,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = chain.from_iterable(
        zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"]))
        for chunk in in_chunks(batches, n_bytes=2**22)
    )
    for shard_index, first_doc in enumerate(documents):
        file_path = f"{run}/{TaskContext.get().partitionId():08d}-{shard_index:08d}.zst"
        doc_ids = []
        n_tokens = 0
        with new_file(f"{root}/{file_path}") as stream:
            writer = FrameWriter(stream)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(token_ids)
                doc_ids.append(doc_id)
                n_tokens += len(token_ids) // encoder.width
                if n_tokens >= shard_tokens or len(doc_ids) >= _MAX_SHARD_DOCUMENTS:
                    break
            writer.finish(
                json.dumps({"width": encoder.width, "doc_ids": doc_ids}).encode()
            )
        stats = {
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "n_documents": len(doc_ids),
            "n_tokens": n_tokens,
        }
        columns = {name: pa.array([value], pa.int64()) for name, value in stats.items()}
        yield pa.record_batch({"file_path": [file_path], **columns})


def _read_shards(
    root: str, wanted: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if _has_id_in_range(wanted, shard["first_id"], shard["last_id"]):
            with open_file(f"{root}/{shard['file_path']}") as file:
                source = (
                    io.BufferedReader(file, CHUNK_BYTES) if wanted is None else file
                )
                yield from _batch_documents(
                    _read_shard_documents(FrameReader(source), shard["start"], wanted)
                )


def _read_shard_documents(
    reader: FrameReader, start: int, wanted: list[int] | None
) -> Iterator[tuple]:
    metadata = json.loads(reader.note)
    width = metadata["width"]
    doc_ids = metadata["doc_ids"]
    frame_indices = [
        index
        for index, doc_id in enumerate(doc_ids)
        if _has_id_in_range(wanted, doc_id, doc_id)
    ]
    for index, content in zip(frame_indices, reader.frames(frame_indices)):
        token_ids = np.frombuffer(content, f"<u{width}").astype("<u4")
        yield doc_ids[index], start + reader.starts[index] // width, len(
            token_ids
        ), token_ids.tobytes()


def _has_id_in_range(
    wanted: list[int] | None, first_id: int | None, last_id: int | None
) -> bool:
    if wanted is None or last_id is None:
        return wanted is None
    position = 0 if first_id is None else bisect_left(wanted, first_id)
    return position < len(wanted) and wanted[position] <= last_id


def _batch_documents(documents: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group documents into record batches, flushing once their token data reaches ``CHUNK_BYTES``."""
    row_type = pa.struct(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "token_ids": pa.binary(),
        }
    )
    rows, n_bytes = [], 0
    for document in documents:
        rows.append(document)
        n_bytes += len(document[-1])
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
