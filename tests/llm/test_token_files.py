import io

import numpy as np
import pytest

from citeloom.llm import queries
from citeloom.llm.plane_format import (
    DOCUMENT_DTYPE,
    PlaneLayout,
    PlaneReader,
    PlaneWriter,
)
from citeloom.llm.token_files import (
    read_id_range,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    checksum_token_ids,
    encode_token_ids,
)
from tests.support import assert_same_rows, collect_dicts


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def write_in_memory_file(ids: np.ndarray, layout: PlaneLayout) -> CountingFile:
    sink = CountingFile()
    writer = PlaneWriter(sink, layout)
    for doc_id, token_ids in enumerate(np.array_split(ids, 7)):
        writer.add(
            np.array([(doc_id, False, len(token_ids))], DOCUMENT_DTYPE), token_ids
        )
    writer.finish()
    return sink


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
@pytest.mark.parametrize("n_ids", [7, 1000, 1001])
def test_id_ranges_round_trip(plane_bits, id_bits, n_ids):
    ids = np.random.default_rng(0).integers(1 << id_bits, size=n_ids, dtype=np.uint32)
    reader = PlaneReader(
        write_in_memory_file(ids, PlaneLayout(100, id_bits, plane_bits))
    )
    assert reader.documents()["n_tokens"].sum() == reader.n_ids == n_ids
    for start, stop in [
        (0, n_ids),
        (3, 5),
        (n_ids // 10, n_ids // 2),
        (n_ids - 1, n_ids),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])


def test_planes_compress_and_short_range_reads_one_block():
    ids = np.random.default_rng(0).integers(256, size=100_000, dtype=np.uint32)
    file = write_in_memory_file(ids, PlaneLayout(1000, 32, 8))
    assert len(file.getvalue()) < 1.2 * len(ids)
    PlaneReader(file).ids(50_010, 50_020)
    assert file.bytes_read < len(file.getvalue()) / 20


def test_truncated_file_is_rejected():
    content = write_in_memory_file(
        np.arange(50, dtype=np.uint32), PlaneLayout(16, 8, 8)
    ).getvalue()
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(content[:-3]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_corpus, encoder, settings, tmp_path
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    output_dir = tmp_path / "a folder é"
    write_token_files(
        odd_corpus, str(output_dir), encoder, 2, block_ids=64, plane_bits=1, file_ids=2
    )
    (output_dir / "tokens-of-a-lost-task.bin").write_bytes(b"unfinished")
    assert read_manifest(spark, str(output_dir)).count() > 8

    rows = sorted(
        collect_dicts(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, pack_token_ids([*encode_token_ids(text), 2]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in rows], expected)
    non_null_doc_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    )
    assert [row["doc_id"] for row in rows] == [None] * 3 + non_null_doc_ids
    end_offsets = np.cumsum([row["n_tokens"] for row in rows])
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]

    all_token_ids = np.frombuffer(b"".join(row["ids"] for row in rows), "<u4")
    assert np.array_equal(
        read_id_range(spark, str(output_dir), 100, 2000), all_token_ids[100:2000]
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_corpus, str(output_dir), encoder, 2)


def test_empty_corpus_round_trips(spark, empty_corpus, encoder, tmp_path):
    write_token_files(empty_corpus, str(tmp_path), encoder, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_roundtrip_query_matches_whole_text_encoding(spark, data_dir, stored_rows):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows):
        ids = [*encode_token_ids(text, queries.WORD_TOKENIZER), 2]
        expected.append((doc_id, start, len(ids), checksum_token_ids(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_roundtrip(spark, data_dir), expected)


def test_unsupported_filesystem_scheme_fails_fast(odd_corpus, encoder):
    with pytest.raises(ValueError, match="s3a"):
        write_token_files(odd_corpus, "ftp://host/tokens", encoder, end_id=2)
