"""Read and write token ids as binary files that a trainer can memory-map.

A token folder holds shards in ascending ``doc_id`` order, and the Parquet table ``manifest`` with
each shard's ``name``, ``n_documents``, ``n_tokens`` and global token offset ``start``. Each shard
consists of two files:

- ``<name>.ids``: the concatenated token ids, as little-endian integers of two or four bytes;
- ``<name>.index``: a header, then the document boundaries and the doc ids, both Elias-Fano encoded.

Each task attempt writes to unique file names. The manifest is written last and lists only the
output of attempts that Spark accepted. Executors access the folder through PyArrow file systems.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack,
    find_run_offsets,
    iter_text_chunks,
)
from tickwright.llm.corpus import (
    get_shuffle_partitions,
    text_job,
    select_texts,
    with_offset,
)
from tickwright.llm.elias_fano import EliasFano
from tickwright.llm.tokenizing import SharedEncoder, Tokenization
from tickwright.sources import storage

_MAGIC = b"TOKIDX01"
# Magic number, bytes per token id, and the first doc id. Doc ids are stored relative to the first.
_HEADER_FORMAT = "<8sBq"
_SHARD_SCHEMA = "name string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_ENCODE_BYTES = 4 << 20
_READ_TOKENS = 2 << 20

# Doc ids, concatenated token ids and token counts for a batch of documents.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenShard:
    """Random-access reader for one shard. Documents are indexed from 0."""

    uri: str
    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    id_steps: EliasFano

    def __len__(self) -> int:
        return self.boundaries.length - 1

    def tokens(self, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the documents in ``[first, stop)``."""
        offsets = self.boundaries.values(first, stop + 1).astype(np.int64)
        file_system, path = FileSystem.from_uri(f"{self.uri}.ids")
        with file_system.open_input_file(path) as file:
            begin, end = offsets[[0, -1]] * self.id_bytes
            return (
                np.frombuffer(file.read_at(end - begin, begin), f"<u{self.id_bytes}"),
                offsets,
            )

    def doc_ids(self, first: int, stop: int) -> pa.Array:
        """Return the doc ids of the documents in ``[first, stop)``. Nulls sort first in a shard."""
        n_null = len(self) - self.id_steps.length
        relative_ids = self.id_steps.values(
            max(0, first - n_null), max(0, stop - n_null)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self.first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - first - len(non_null_ids), pa.int64()), non_null_ids]
        )


def open_shard(folder_uri: str, name: str) -> TokenShard:
    """Load the index of a shard listed in the manifest."""
    file_system, path = FileSystem.from_uri(f"{folder_uri}/{name}.index")
    with file_system.open_input_stream(path) as stream:
        header = stream.read(struct.calcsize(_HEADER_FORMAT))
        magic, id_bytes, first_doc_id = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token index")
        boundaries = EliasFano.read(stream)
        relative_ids = EliasFano.read(stream)
    return TokenShard(
        f"{folder_uri}/{name}", id_bytes, first_doc_id, boundaries, relative_ids
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each ``text`` untruncated, append the end id, and write in ``doc_id`` order.

    A null or empty text produces only the end id. Every row is written: null doc ids sort first,
    and duplicate doc ids are ordered by text. Other columns are ignored, and empty input produces
    an empty manifest. A shard is closed once it has at least ``shard_tokens`` tokens. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = SharedEncoder(spark, tokenization)
    write = partial(
        _write_shards, storage.get_qualified_uri(spark, folder), encoder, shard_tokens
    )
    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with text_job(spark, "token-shards") as persist:
        shards = persist(sorted_df.mapInArrow(write, _SHARD_SCHEMA))
        manifest = with_offset(shards, ["name"], col("n_tokens"), persist)
        manifest.withColumnRenamed("offset", "start").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids_crc32``.

    If ``with_ids`` is set, an ``ids`` column holds the token ids as little-endian 32-bit integers.
    The checksum is always computed over that representation.
    """
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    # Each row expands to a whole shard, so the manifest's size must not determine the parallelism.
    repartitioned_df = manifest.repartition(get_shuffle_partitions(spark), "name")
    read = partial(_read_shards, storage.get_qualified_uri(spark, folder), with_ids)
    return repartitioned_df.mapInArrow(
        read, f"{_DOCUMENT_SCHEMA}, ids binary" if with_ids else _DOCUMENT_SCHEMA
    )


def _write_shards(
    folder_uri: str, shared: SharedEncoder, shard_tokens: int, batches: Batches
) -> Batches:
    encoder = shared.get()
    partition_id = TaskContext.get().partitionId()
    chunks = iter_text_chunks(batches, _ENCODE_BYTES)
    encoded = ((chunk["doc_id"], *encoder.encode(chunk["text"])) for chunk in chunks)
    for shard_index, first_batch in enumerate(encoded):
        name = f"tokens-{partition_id:08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
        counts = _write_shard(
            folder_uri, name, chain([first_batch], encoded), shard_tokens
        )
        yield pa.RecordBatch.from_pylist([{"name": name, **counts}])


def _write_shard(
    folder_uri: str, name: str, encoded: Iterator[_EncodedBatch], shard_tokens: int
) -> dict[str, int]:
    """Write batches from ``encoded`` until the shard is full, buffering only its index."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    doc_ids, lengths, n_tokens = [], [], 0
    with file_system.open_output_stream(f"{folder}/{name}.ids") as stream:
        for chunk_doc_ids, ids, chunk_lengths in encoded:
            stream.write(ids.tobytes())
            doc_ids.append(chunk_doc_ids.drop_null().to_numpy().copy())
            lengths.append(chunk_lengths)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                break
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    with file_system.open_output_stream(f"{folder}/{name}.index") as stream:
        stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, ids.itemsize, first_doc_id))
        stream.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        stream.write(EliasFano.encode(doc_ids - first_doc_id).to_bytes())
    return {"n_documents": len(lengths), "n_tokens": n_tokens}


def _read_shards(folder_uri: str, with_ids: bool, manifest: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = open_shard(folder_uri, entry["name"])
        starts = shard.boundaries.values(0, len(shard))
        for first, stop in pairwise(find_run_offsets(starts // _READ_TOKENS).tolist()):
            ids, offsets = shard.tokens(first, stop)
            ids, local_offsets = ids.astype("<u4"), offsets - offsets[0]
            columns = {
                "doc_id": shard.doc_ids(first, stop),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[begin:end]) for begin, end in pairwise(local_offsets)
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": pack(ids, local_offsets)} if with_ids else {})
            )
