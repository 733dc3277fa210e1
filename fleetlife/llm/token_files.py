"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

A corpus directory contains a Parquet table ``manifest`` and three files per part:

=========== ============================================================================
``.bin``    concatenated token ids of all documents, little-endian unsigned integers
``.idx``    unsigned 64-bit offsets: document ``i`` spans tokens ``idx[i]:idx[i + 1]``
``.docs``   signed 64-bit document ids; documents past the last entry have a null id
=========== ============================================================================

The manifest records each part's ``first_doc`` and ``first_token`` as prefix sums over the
preceding parts, so parts can be written independently and still have global offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from fleetlife.llm.batches import to_binary_array, slice_by_size, split_text_batches
from fleetlife.llm.shared_files import resolve_file_system, qualified
from fleetlife.llm.tokenizer import SLICE_BYTES, Vocabulary
from fleetlife.plans import sizing

_MANIFEST_SCHEMA = "part long, name string, dtype string, n_docs long, n_tokens long"
_TOKENS_PER_READ = 1 << 22


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, corpus_dir: str) -> None:
    """Tokenize ``docs`` and write them to a new corpus directory, in ascending ``doc_id`` order.

    Each range partition is streamed to one part. Every task attempt uses unique file names, and
    the manifest is written last and lists only successful attempts, so lost executors and aborted
    jobs leave orphaned files at worst. The write fails if the directory already has a manifest.
    The directory must be on a file system that PyArrow can open.

    A null or empty text is encoded as just the end id. Rows with duplicate ids are all written
    consecutively, and rows with null ids come last. Empty input produces an empty manifest.
    """
    corpus_dir = qualified(docs.sparkSession, corpus_dir)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts = sorted_texts.mapInArrow(
        lambda batches: _write_part(batches, vocabulary, corpus_dir), _MANIFEST_SCHEMA
    )

    # An unpartitioned window is safe here: there is at most one row per shuffle partition.
    cumulative_window = Window.orderBy("part")
    offset_cols = {
        "first_doc": F.sum("n_docs").over(cumulative_window) - col("n_docs"),
        "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    parts.withColumns(offset_cols).write.parquet(f"{corpus_dir}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus manifest, which has one row per part."""
    schema = f"{_MANIFEST_SCHEMA}, first_doc long, first_token long"
    return spark.read.schema(schema).parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a corpus.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as raw bytes.
    """
    corpus_dir = qualified(spark, corpus_dir)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenPart(corpus_dir, entry["name"], entry["dtype"]).rows(
                entry["first_token"]
            )

    parts = read_manifest(spark, corpus_dir).repartition(sizing.parallelism(spark))
    return parts.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenPart:
    """Random-access reader for the documents of one part, usable with or without Spark.

    Files on a mounted file system are memory-mapped. Others are read by byte range.
    """

    def __init__(self, corpus_dir: str, name: str, dtype: str) -> None:
        filesystem, root = resolve_file_system(corpus_dir)
        self.dtype = np.dtype(dtype)
        self.offsets = _read_array(filesystem, f"{root}/{name}.idx", "<u8").view(
            np.int64
        )
        self.doc_ids = _read_array(filesystem, f"{root}/{name}.docs", "<i8")
        self._ids = filesystem.open_input_file(f"{root}/{name}.bin")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this part."""
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read a range of this part's token ids, which may span documents."""
        self._ids.seek(start * self.dtype.itemsize)
        return np.frombuffer(
            self._ids.read_buffer((end - start) * self.dtype.itemsize), self.dtype
        )

    def rows(self, first_token: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the schema of :func:`read_token_files`."""
        null_doc_ids = pa.nulls(len(self) - len(self.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(self.doc_ids), null_doc_ids])
        for doc_slice in slice_by_size(np.diff(self.offsets), _TOKENS_PER_READ):
            offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
            token_ids = to_binary_array(
                self.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_slice],
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids.cast(pa.binary()),
                }
            )


def _write_part(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, corpus_dir: str
) -> Iterator[pa.RecordBatch]:
    text_batches = split_text_batches(batches, SLICE_BYTES)
    if (first_batch := next(text_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, root = resolve_file_system(corpus_dir)
    filesystem.create_dir(root)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{root}/{name}.{extension}")
            )
            for extension in ("bin", "idx", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], text_batches):
            token_ids, offsets = vocabulary.encode(batch["text"])
            token_file.write(token_ids)
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    entry = {"part": partition_id, "name": name, "dtype": vocabulary.dtype.str}
    yield pa.RecordBatch.from_pylist(
        [{**entry, "n_docs": n_docs, "n_tokens": n_tokens}]
    )


def _read_array(filesystem: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
