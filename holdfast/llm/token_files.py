"""Read and write a tokenized corpus as compressed binary files.

The token ids of all documents form a single stream in ascending ``doc_id`` order. Each task writes its range of the
stream as one shard, split into chunks with a fixed number of ids. Each chunk is transposed into four byte planes,
least significant first, which are compressed separately: the upper planes are nearly constant and compress to almost
nothing.

    data/*.planes   consecutive chunks, each a header of five little-endian uint32 (the number of ids, then the size of
                    each plane) followed by four zstandard frames
    chunks/         Parquet chunk index (``CHUNK_SCHEMA``), listing the documents that start in each chunk
    shards/         Parquet table of each shard's start position in the stream

Each task attempt writes to a unique file, and only files referenced by the committed index belong to the corpus, so
executor loss and speculative execution cannot corrupt it.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import SettingsError
from holdfast.llm.buffers import binary_array, lengths_to_offsets, slice_text_batches
from holdfast.llm.corpus import low_footprint_writes, broadcast_vocabulary, select_texts
from holdfast.llm.tokenizing import ID_TYPE, TextEncoder
from holdfast.operators.ordering import sum_preceding
from holdfast.sources import files

CHUNK_SCHEMA = """shard int, file string, byte_offset long, n_bytes long, chunk_start long, n_ids long,
    documents array<struct<doc_id long, start long, n_tokens long>>"""
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_HEADER_FORMAT = "<5I"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = 2**18,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token stream to a new folder.

    A null or empty text produces only ``end_id``. Duplicate rows are all written. Rows with the same id are ordered by
    the CRC-32 of their text, then by text, and null ids sort last. Empty input produces an empty index. Executors
    access the folder through Arrow's file system API.
    """
    if chunk_ids < 1:
        raise SettingsError("A chunk must hold at least one id")
    spark = docs.sparkSession
    files.make_folder(spark, f"{folder}/data")
    data_folder = files.resolve_uri(spark, f"{folder}/data")
    get_encoder = broadcast_vocabulary(spark, tokenizer_path, TextEncoder)
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_chunks(batches, get_encoder(), end_id, chunk_ids)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:06}-{uuid.uuid4().hex}.planes"
        fs, path = FileSystem.from_uri(data_folder)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for chunk_idx, (ids, documents) in enumerate(chain([first_chunk], chunks)):
                index_row = (
                    shard,
                    file_name,
                    file.tell(),
                    file.write(pack_chunk(ids)),
                    chunk_idx * chunk_ids,
                    len(ids),
                    documents,
                )
                yield pa.record_batch([[value] for value in index_row], schema=schema)

    # The checksum spreads a skewed or null id across shards without using full texts as range partition bounds.
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("checksum")
    sorted_docs = (
        select_texts(docs)
        .withColumn("checksum", F.crc32("text"))
        .repartitionByRange(*sort_keys)
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*sort_keys, "text").drop("checksum")
    with low_footprint_writes(spark):
        sorted_docs.mapInArrow(write_shard, CHUNK_SCHEMA).write.parquet(
            f"{folder}/chunks"
        )

    # This aggregate has only one row per write task.
    shard_sizes = (
        _read_chunks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_sizes.select(
        "shard", sum_preceding("n_ids", [], "shard").alias("shard_start")
    ).write.parquet(f"{folder}/shards")


def chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per chunk. Token positions are relative to ``shard_start``, the shard's offset in the stream."""
    return _read_chunks(spark, folder).join(
        F.broadcast(spark.read.parquet(f"{folder}/shards")), "shard"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    data_folder = files.resolve_uri(spark, f"{folder}/data")
    schema = to_arrow_schema(StructType.fromDDL(DOCUMENT_SCHEMA))

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(data_folder)
        for chunk in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            doc_ids, starts, lengths = map(
                list, zip(*(document.values() for document in chunk["documents"]))
            )
            offsets = starts[0] - chunk["chunk_start"] + lengths_to_offsets(lengths)
            with fs.open_input_file(f"{path}/{chunk['file']}") as file:
                ids = read_ids(file, chunk["byte_offset"], offsets[-1])
            packed_ids = binary_array(
                ids.view(np.uint8), offsets * ID_TYPE.itemsize
            ).cast(pa.binary())
            yield pa.record_batch(
                [doc_ids, np.add(starts, chunk["shard_start"]), lengths, packed_ids],
                schema=schema,
            )

    # Index rows are small but expensive to process, so repartition to match the number of write tasks.
    n_shards = max(spark.read.parquet(f"{folder}/shards").count(), 1)
    chunks = (
        chunk_index(spark, folder)
        .where(F.size("documents") > 0)
        .repartition(n_shards, "shard", "chunk_start")
    )
    return chunks.mapInArrow(read_documents, DOCUMENT_SCHEMA)


def pack_chunk(ids: np.ndarray) -> bytes:
    planes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames = [compressor.compress(plane.tobytes()) for plane in planes]
    return struct.pack(_HEADER_FORMAT, len(ids), *map(len, frames)) + b"".join(frames)


def read_ids(file: pa.NativeFile, byte_offset: int, min_ids: int) -> np.ndarray:
    """Read whole chunks starting at ``byte_offset`` until at least ``min_ids`` token ids have been decoded."""
    file.seek(byte_offset)
    chunks = []
    while min_ids > 0:
        n_ids, *frame_sizes = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        planes = [
            np.frombuffer(zstandard.decompress(file.read(size)), np.uint8)
            for size in frame_sizes
        ]
        chunks.append(np.stack(planes, axis=1).view(ID_TYPE).ravel())
        min_ids -= n_ids
    return np.concatenate(chunks)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, chunk_ids: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield a shard's token ids in chunks, each with the id, start and length of the documents that start in it."""
    buffer, chunk_idx = np.empty(0, ID_TYPE), 0
    docs_by_chunk: dict[int, list[tuple]] = {}
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        starts = chunk_idx * chunk_ids + len(buffer) + lengths_to_offsets(lengths)
        for doc_id, start, length in zip(
            batch["doc_id"].to_pylist(), starts.tolist(), lengths.tolist()
        ):
            docs_by_chunk.setdefault(start // chunk_ids, []).append(
                (doc_id, start, length)
            )
        buffer = np.concatenate([buffer, np.insert(ids, offsets[1:], end_id)])
        while len(buffer) >= chunk_ids:
            yield buffer[:chunk_ids], docs_by_chunk.pop(chunk_idx, [])
            buffer = buffer[chunk_ids:]
            chunk_idx = chunk_idx + 1
    if len(buffer):
        yield buffer, docs_by_chunk.pop(chunk_idx, [])


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks")
