"""Read and write a corpus as binary files of token ids, ordered by ``doc_id``.

Each task encodes one range partition and streams it to files in ``plane_format``. The ``manifest``
table, which Spark commits last, is the sole record of which files belong to the corpus, their
order and their global token offsets. Orphan files from failed or retried tasks are therefore never
read. The folder can be on any file system that PyArrow supports: mounted, HDFS, S3, GCS or Azure.
Other file systems are rejected before any work starts.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64

from citeloom.limits import get_shuffle_partitions
from citeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_ranges_by_size,
    select_id_and_text,
    slice_text_batches,
)
from citeloom.llm.encoding import ID_TYPE, Encoder
from citeloom.llm.plane_format import (
    DOCUMENT_DTYPE,
    PlaneLayout,
    PlaneReader,
    PlaneWriter,
)
from citeloom.storage import to_arrow_uri, exists, create_local_df, stage

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    *,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    file_ids: int = 1 << 28,
) -> None:
    """Encode each text, append ``end_id`` and write the token ids under ``folder``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Files roll over soon after reaching
    ``file_ids`` tokens, always at a document boundary, so a document never spans files.

    A null or empty text is encoded as just ``end_id``. Every row is written, including duplicates;
    rows with the same ``doc_id`` are adjacent and deterministically ordered, and null ids sort
    first. An empty corpus produces an empty manifest, and other columns are ignored. An existing
    corpus is never overwritten.
    """
    spark = documents.sparkSession
    uri = to_arrow_uri(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    layout = PlaneLayout(
        block_ids, max(encoder.n_ids - 1, end_id, 1).bit_length(), plane_bits
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        text_batches = slice_text_batches(batches)
        for first_batch in text_batches:
            file_system.create_dir(root)
            file_name = (
                f"tokens-{partition_id:06}-{offset:014}-{uuid.uuid4().hex[:12]}.bin"
            )
            with file_system.open_output_stream(f"{root}/{file_name}") as sink:
                writer = PlaneWriter(sink, layout)
                for batch in chain([first_batch], text_batches):
                    token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
                    writer.add(
                        _build_document_records(batch["doc_id"], np.diff(doc_offsets)),
                        token_ids,
                    )
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            entry = {
                "file": file_name,
                "n_documents": writer.n_documents,
                "n_tokens": writer.n_ids,
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"start": offset, "range": partition_id}]
            )
            offset += writer.n_ids

    # Use the input partition id as the final tie-breaker so that identical rows can span partitions.
    sort_columns = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        select_id_and_text(documents)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(get_shuffle_partitions(spark), *sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    files = stage(
        sorted_df.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, range long")
    )
    _with_global_offsets(files).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with ``n_documents``, ``n_tokens`` and ``start``, its global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document."""
    uri = to_arrow_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(PlaneReader(source), entry["start"])

    files = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return files.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_id_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Read the token ids at global offsets ``[start, stop)``, e.g. to fetch a training sample."""
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    entries = (
        read_manifest(spark, folder).filter(overlaps & lit(start < stop)).collect()
    )
    file_system, root = FileSystem.from_uri(to_arrow_uri(spark, folder))
    chunks = [np.empty(0, ID_TYPE)]
    for entry in sorted(entries, key=lambda entry: entry.start):
        with file_system.open_input_file(f"{root}/{entry.file}") as source:
            local_range = max(start - entry.start, 0), min(
                stop - entry.start, entry.n_tokens
            )
            chunks.append(PlaneReader(source).ids(*local_range))
    return np.concatenate(chunks)


def _build_document_records(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), null_mask, lengths], DOCUMENT_DTYPE
    )


def _with_global_offsets(files: DataFrame) -> DataFrame:
    """Convert each file's ``start`` from a partition-local token offset to a global one."""
    totals = sorted(files.groupBy("range").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        np.array([total for _, total in totals], np.int64)
    ).tolist()
    offset_rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    offsets_df = create_local_df(
        files.sparkSession, offset_rows, "range long, shift long"
    )
    joined_df = files.join(broadcast(offsets_df), "range")
    return joined_df.withColumn("start", col("start") + col("shift")).drop(
        "range", "shift"
    )


def _read_documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    documents = reader.documents()
    offsets = lengths_to_offsets(documents["n_tokens"])
    for start, stop in split_ranges_by_size(documents["n_tokens"], _IDS_PER_BATCH):
        batch = documents[start:stop]
        batch_offsets = offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch["doc_id"].copy(), mask=batch["anonymous"].copy()
                ),
                "start": file_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary_array(
                    reader.ids(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )
