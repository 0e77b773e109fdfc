"""Store a corpus as binary files of token ids, ordered by document id.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent tokens take one
byte in the ``varint`` encoding. An output folder contains:

- ``ranks.bin``: the token id for each rank, as unsigned 32-bit integers.
- ``tokens-START.bin``: consecutive documents starting at token offset START in the corpus. It is a
  sequence of blocks, each with a header (magic bytes, start, document count, data size), the
  document ids and token counts as 64-bit integers, the control bytes and the data bytes.
- ``manifest``: a Parquet table of the token files. It is written last; unlisted files are ignored.

All numbers are little-endian. Files get their final name only when complete, and a retried task
writes identical bytes, so executor failures never leave partial token files.
"""

import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import varint
from martwright.llm.corpus import (
    Batches,
    sum_partition_vectors,
    total_text_bytes,
    select_texts,
    working_steps,
)
from martwright.llm.tokenizing import BatchTokenizer
from martwright.llm.words import run_offsets, run_start_mask, rebatch_by_bytes
from martwright.sources.locations import Location
from martwright.sources.scratch import materialize

_MAGIC_BYTES = b"MWTOKEN1"
_HEADER_FORMAT = "<8sqqq"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long, bytes long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class Block(NamedTuple):
    """Consecutive documents with their corpus offset, token counts and concatenated token ids."""

    start: int
    doc_ids: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


def _ids_to_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each document's token ids into one binary value."""
    offsets = (bounds * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _binary_to_ids(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        folder if ":" in folder else os.path.abspath(folder)
    )


def _write_file(folder: str, blocks: Iterator[Block], id_to_rank: np.ndarray) -> dict:
    fs, path = _file_system(folder)
    temp_path = f"{path}/_{uuid4().hex}.draft"
    starts, n_docs, n_tokens = [], 0, 0
    with fs.open_output_stream(temp_path) as out:
        for block in blocks:
            control, data = varint.encode(id_to_rank.take(block.ids))
            out.write(
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC_BYTES,
                    block.start,
                    len(block.doc_ids),
                    len(data),
                )
            )
            out.write(np.stack([block.doc_ids, block.counts]).astype("<i8").tobytes())
            out.write(control + data)
            starts.append(block.start)
            n_docs, n_tokens = n_docs + len(block.doc_ids), n_tokens + len(block.ids)
        file_size = out.tell()
    file_name = f"tokens-{starts[0]:016d}.bin"
    fs.move(temp_path, f"{path}/{file_name}")
    return {
        "file": file_name,
        "start": starts[0],
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "bytes": file_size,
    }


def read_blocks(folder: str, file_name: str) -> Iterator[Block]:
    """Yield a token file's blocks with ranks mapped back to token ids. Does not require Spark."""
    fs, path = _file_system(folder)
    with fs.open_input_stream(f"{path}/ranks.bin") as source:
        rank_to_id = np.frombuffer(source.read(), _TOKEN_ID_DTYPE)
    with fs.open_input_stream(f"{path}/{file_name}") as source:
        while header := source.read(struct.calcsize(_HEADER_FORMAT)):
            magic, start, n_docs, data_size = struct.unpack(_HEADER_FORMAT, header)
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{file_name} is no token file")
            doc_ids, counts = np.frombuffer(source.read(16 * n_docs), "<i8").reshape(
                2, n_docs
            )
            control = source.read(varint.control_size(counts.sum()))
            ranks = varint.decode(control, source.read(data_size), counts.sum())
            yield Block(start, doc_ids, counts, rank_to_id.take(ranks))


def _tokenize_texts(
    texts: DataFrame, definition: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Tokenize each text, recording its partition (``part``) and token ``offset`` within it."""
    # Python workers cache broadcast values, so a worker's tasks share one tokenizer and word cache.
    broadcast = texts.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Batches) -> Batches:
        if "tokenizer" not in broadcast.value:
            # Spark already runs one task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["tokenizer"] = BatchTokenizer(broadcast.value["definition"])
        offset = 0
        for batch in rebatch_by_bytes(batches):
            ids, bounds = broadcast.value["tokenizer"].encode(batch["text"])
            ids = np.insert(ids.astype(dtype), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            columns = [
                offset + bounds[:-1],
                np.diff(bounds),
                _ids_to_binary(ids, bounds),
            ]
            names = ["doc_id", "part", "offset", "n_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"], batch["part"], *columns], names)
            offset += len(ids)

    return texts.withColumn("part", F.spark_partition_id()).mapInArrow(
        tokenize, "doc_id long, part int, offset long, n_tokens long, ids binary"
    )


def _ids_by_frequency(
    tokenized: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Return all token ids in descending order of frequency."""

    def count_tokens(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches, "ids"):
            yield np.bincount(_binary_to_ids(batch["ids"], dtype), minlength=vocab_size)

    counts = sum_partition_vectors(tokenized.select("ids"), count_tokens, vocab_size)
    return np.argsort(-counts, kind="stable").astype(_TOKEN_ID_DTYPE)


def _iter_run_blocks(
    batches: Batches, partition_offsets: np.ndarray, dtype: np.dtype
) -> Iterator[tuple[int, Block]]:
    """Yield ``(run_start, block)``, where a run is a contiguous token range in one partition."""
    run_start = expected_next = None
    for batch in rebatch_by_bytes(batches, "ids"):
        partition_ids = batch["part"].to_numpy()
        counts = batch["n_tokens"].to_numpy()
        starts = partition_offsets[partition_ids] + batch["offset"].to_numpy()
        is_block_start = run_start_mask(partition_ids) | run_start_mask(
            starts - run_offsets(counts)[:-1]
        )
        for first_row, end_row in pairwise(
            [*np.flatnonzero(is_block_start), len(batch)]
        ):
            rows = batch[first_row:end_row]
            start = int(starts[first_row])
            ids = _binary_to_ids(rows["ids"], dtype)
            run_start = (
                run_start
                if (partition_ids[first_row], start) == expected_next
                else start
            )
            expected_next = partition_ids[first_row], start + len(ids)
            yield run_start, Block(
                start, rows["doc_id"].to_numpy(), counts[first_row:end_row], ids
            )


def _write_runs(
    tokenized: DataFrame, folder: str, id_to_rank: np.ndarray, dtype: np.dtype
) -> DataFrame:
    """Return the manifest rows. Evaluating them writes one file per run, without a shuffle."""
    partition_sizes = dict(tokenized.groupBy("part").sum("n_tokens").collect())
    partition_offsets = run_offsets(
        np.array(
            [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
        )
    )

    def write_files(batches: Batches) -> Batches:
        for _, run in groupby(
            _iter_run_blocks(batches, partition_offsets, dtype), key=itemgetter(0)
        ):
            entry = _write_file(folder, (block for _, block in run), id_to_rank)
            yield pa.RecordBatch.from_pylist([entry])

    return tokenized.mapInArrow(write_files, _MANIFEST_SCHEMA)


@dataclass(frozen=True)
class TokenFiles:
    """Token files stored in ``folder``, which must be accessible from every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        *,
        part_bytes: int = 32 << 20,
    ) -> "TokenFiles":
        """Tokenize ``docs`` into a new ``folder``, with about ``part_bytes`` of text per file.

        ``end_id`` is appended to every document, so a null or empty text encodes to just that id.
        Rows with duplicate document ids, as in a mix, are all written consecutively, sorted by
        text. An empty corpus produces an empty manifest. Texts are shuffled and tokenized once.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        vocab_size = max(BatchTokenizer(definition).id_count, end_id + 1)
        dtype = np.min_scalar_type(vocab_size - 1)
        parallelism = spark.sparkContext.defaultParallelism
        n_partitions = max(math.ceil(total_text_bytes(texts) / part_bytes), parallelism)
        sorted_texts = texts.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        with working_steps(spark):
            tokenized = materialize(
                _tokenize_texts(sorted_texts, definition, end_id, dtype),
                compression="zstd",
            )
            rank_to_id = _ids_by_frequency(tokenized, vocab_size, dtype)
            Location(spark, f"{folder}/ranks.bin").create(rank_to_id.tobytes())
            manifest = _write_runs(
                tokenized, folder, np.argsort(rank_to_id).astype(_TOKEN_ID_DTYPE), dtype
            )
            manifest.write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return ``(file, start, n_docs, n_tokens, bytes)`` for each token file."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def read(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ``ids`` packed as little-endian uint32."""
        folder = self.folder

        def read_documents(batches: Batches) -> Batches:
            for file_name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                for start, doc_ids, counts, ids in read_blocks(folder, file_name):
                    bounds = run_offsets(counts)
                    columns = [
                        doc_ids,
                        start + bounds[:-1],
                        counts,
                        _ids_to_binary(ids, bounds),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            self.manifest()
            .select("file")
            .repartition(parallelism)
            .mapInArrow(read_documents, _DOCUMENTS_SCHEMA)
        )
