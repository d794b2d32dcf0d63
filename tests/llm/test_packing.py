import random
from collections import Counter, defaultdict

import pytest

from citeloom.llm import queries
from citeloom.llm.packing import (
    pack_documents,
    assign_sequences,
    plan_slots,
    assemble_sequences,
)
from citeloom.storage import create_local_df, stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    checksum_token_ids,
    encode_token_ids,
)
from tests.support import assert_same_rows, collect_dicts


def reference_best_fit_loads(lengths, capacity) -> list[int]:
    """Return the sorted bin loads from sequential best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*encode_token_ids(text), 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end]


def assert_packed_by_best_fit(rows, capacity):
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit_loads(
        [row["length"] for row in rows], capacity
    )


@pytest.mark.parametrize("seed", range(25))
def test_histogram_plan_matches_sequential_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = rng.choices(rng.choices(range(1, capacity + 1), k=12), k=200)
    rows = [
        {
            "length": slots.length,
            "sequence_id": slots.first_sequence + i // slots.per_sequence,
            "offset": slots.first_offset + i % slots.per_sequence * slots.length,
        }
        for slots in plan_slots(Counter(lengths), capacity)
        for i in range(slots.stop_rank - slots.first_rank)
    ]
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert_packed_by_best_fit(rows, capacity)


def test_plan_size_is_bounded_for_large_corpora():
    plan = plan_slots({length: 10**12 // length for length in range(1, 1025)}, 1024)
    assert len(plan) < 5000


def test_rejects_lengths_above_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)


def test_edge_case_rows_are_fully_packed_and_assembled(odd_corpus, encoder):
    packed_df = stage(pack_documents(odd_corpus, encoder, 128, 2))
    expected = [
        (*chunk[:4], pack_token_ids(chunk[4]))
        for chunk in reference_chunks(EDGE_CASE_ROWS, 128)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_packed_by_best_fit(collect_dicts(packed_df), 128)
    sequences_by_id = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for row in collect_dicts(packed_df):
        sequence = sequences_by_id[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_duplicate_chunks_with_conflicting_columns_get_distinct_slots(spark):
    schema = (
        "doc_id long, piece int, length long, lane string, rank string, offset string"
    )
    packed_df = assign_sequences(
        create_local_df(spark, [(None, 0, 3, "a", "b", "c")] * 50, schema), 10
    )
    assert_packed_by_best_fit(collect_dicts(packed_df), 10)
    assert packed_df.filter("lane = 'a' AND rank = 'b'").count() == 50


def test_empty_corpus_returns_no_rows(empty_corpus, encoder):
    assert (
        assemble_sequences(pack_documents(empty_corpus, encoder, 128, 2)).collect()
        == []
    )


def test_query_packs_every_token(spark, data_dir, stored_rows):
    result_df = stage(queries.packed_pieces(spark, data_dir))
    expected = [
        (*chunk[:4], checksum_token_ids(chunk[4]))
        for chunk in reference_chunks(stored_rows, 1024)
    ]
    assert_same_rows(result_df.drop("sequence_id", "offset"), expected)
    assert_packed_by_best_fit(collect_dicts(result_df), 1024)
