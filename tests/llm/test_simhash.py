import random
import re
from itertools import combinations

import pytest
import xxhash

from citeloom import limits
from citeloom.llm import queries
from citeloom.llm.simhash import SimHash, covering_masks
from citeloom.operators.components import component_roots
from citeloom.storage import create_local_df, stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def reference_fingerprint(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", encode_utf8(text).lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64(b' '.join(s), seed=42).intdigest():064b}" for s in shingles
    ]
    majority_bits = [
        "1" if 2 * column.count("1") > len(hash_bits) else "0"
        for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_fingerprint_groups(fingerprints, radius) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_duplicates(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_fingerprint_groups([value for _, value in fingerprints], 2)
    for doc_id, value in fingerprints:
        member_ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        )
        yield doc_id, value, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for base_mask in (0, *covering_masks(radius)[:2]):
        masks = covering_masks(radius, base_mask)
        unset_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
        assert all(
            mask & base_mask == base_mask and (mask != base_mask or not unset_bits)
            for mask in masks
        )
        for bits in combinations(unset_bits, radius):
            assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 256), (2, 4), (3, 40)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, settings, radius, bucket_size
):
    settings(limits.LINKS_PER_TASK, 500)
    rng = random.Random(radius)
    fingerprints = {0, -1}
    while len(fingerprints) < 600:
        flipped_bits = rng.sample(range(0, 63, 2), rng.randint(1, radius + 1))
        fingerprints.add(
            rng.choice([0, 0, *sorted(fingerprints)[::60]])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = stage(
        SimHash(radius=radius, bucket_size=bucket_size).links(fingerprints_df)
    )
    groups = reference_fingerprint_groups(fingerprints, radius)
    expected = [
        (value, min(group)) for value, group in groups.items() if value != min(group)
    ]
    assert 100 < len(expected) < 590
    assert_same_rows(component_roots(edges_df), expected)


def test_edge_case_rows_match_brute_force(odd_corpus):
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in collect_tuples(SimHash().groups(odd_corpus))
    ]
    assert_same_rows(actual, brute_force_duplicates(EDGE_CASE_ROWS))


def test_drop_duplicates_keeps_one_row_per_group(spark, either_path):
    near_duplicate = (20, generate_text(4, 30_000) + " and three more")
    rows = [*EDGE_CASE_ROWS, near_duplicate, *[(100 + n, "one") for n in range(60)]]
    deduplicated_df = SimHash().drop_duplicates(make_corpus_df(spark, rows))
    assert "hashpartitioning(cast(" not in get_physical_plan(deduplicated_df)
    first_row_per_group = [
        EDGE_CASE_ROWS[index] for index in (0, 3, 4, 7, 8, 9, 10, 11, 12, 13, 14)
    ]
    assert_same_rows(deduplicated_df, with_conflicting_columns(first_row_per_group))


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = SimHash().drop_duplicates(
        make_corpus_df(spark, [(1, "a b"), (2, "a b"), (3, "c")])
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, with_conflicting_columns([(1, "a b"), (3, "c")]))


def test_empty_corpus_returns_no_rows(empty_corpus):
    assert SimHash().groups(empty_corpus).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir, stored_rows):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force_duplicates(stored_rows)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
