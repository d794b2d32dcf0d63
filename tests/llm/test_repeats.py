import hashlib
import random
import re
import tracemalloc
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import queries, repeats
from citeloom.llm.parcels import Route
from citeloom.llm.repeats import RepeatSearch
from citeloom.llm.suffix_arrays import (
    SEPARATOR,
    compute_lcp,
    build_suffix_array,
    window_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    make_corpus_df,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)
from tests.llm.local_search import count_removed_bytes
from tests.support import assert_same_rows, collect_dicts


def brute_force_repeats(rows, window=50):
    """Look up every window in a dictionary of all windows."""
    earliest = {}
    for doc_id, data in sorted(
        (i, encode_utf8(text)) for i, text in rows if i is not None
    ):
        for at in range(len(data) - window + 1):
            earliest.setdefault(data[at : at + window], doc_id)
    for doc_id, text in rows:
        data = encode_utf8(text)
        stays = bytearray(b"\1" * len(data))
        for at in range(len(data) - window + 1 if doc_id is not None else 0):
            if earliest[data[at : at + window]] < doc_id:
                stays[at : at + window] = bytes(window)
        spans = [run.span() for run in re.finditer(b"\0+", stays)]
        yield doc_id, len(data), spans, bytes(compress(data, stays))


def collect_report_rows(report):
    return [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(s.values()) for s in row["removed"]],
            row["kept"],
        )
        for row in collect_dicts(report)
    ]


@given(st.binary(min_size=1) | st.text("a\0", min_size=1, max_size=150).map(str.encode))
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_suffixes_are_sorted_and_their_common_prefixes_measured(data):
    text = np.frombuffer(data, np.uint8)
    order = build_suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda at: data[at:])
    shared = compute_lcp(text, order, np.array([0]), np.array([len(data)]), limit=20)
    expected = [
        len(commonprefix([data[a:], data[b:]])[:20]) for a, b in zip(order, order[1:])
    ]
    assert shared[order].tolist() == [0, *expected]


@pytest.mark.parametrize("shard_bytes", [1, 700, 10**6])
def test_equal_windows_share_a_class_across_shards(shard_bytes):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 6, size=300)
    passages = rng.integers(2, size=(300, 14), dtype=np.uint8)
    passages[np.arange(14) >= (counts + 8)[:, None]] = SEPARATOR
    windows = [
        row[at : at + 9].tobytes()
        for row, n in zip(passages, counts)
        for at in range(n)
    ]
    distinct = sorted(set(windows))
    text = passages[np.arange(14) < (counts + 9)[:, None]]
    classes = window_classes(text, counts, 9, shard_bytes)
    assert [distinct[number] for number in classes] == windows


def test_odd_rows_match_a_dictionary_of_all_windows(odd_corpus):
    assert_same_rows(
        collect_report_rows(RepeatSearch().report(odd_corpus)),
        brute_force_repeats(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(50, 3000, 4096),
        RepeatSearch(50, 9000, 5),
        RepeatSearch(17, 20_000, 30),
        RepeatSearch(50, 1000, 4096, fan_out=11),
        RepeatSearch(50, 1000, 20, fan_out=3),
    ],
)
def test_blocks_relays_and_common_anchors_do_not_change_the_result(spark, search):
    rng = random.Random(0)
    source = generate_text(0, 300) + "ab" * 80 + " " * 90

    def patchwork() -> str:
        starts = rng.choices(range(len(source)), k=rng.randrange(6))
        return "".join(
            source[at : at + rng.choice([10, 45, 48, 50, 52, 150])] for at in starts
        )

    rows = [(rng.randrange(250), patchwork()) for _ in range(300)]
    assert_same_rows(
        collect_report_rows(search.report(make_corpus_df(spark, rows))),
        brute_force_repeats(rows, search.window),
    )


def test_odd_rows_pass_through_relays(odd_corpus):
    search = RepeatSearch(block_bytes=20_000, fan_out=2)
    assert_same_rows(
        collect_report_rows(search.report(odd_corpus)),
        brute_force_repeats(EDGE_CASE_ROWS),
    )


def test_relays_add_up_anchors_that_each_block_holds_once(spark):
    rows = [(n, generate_text(n % 40, 60)) for n in range(70)]
    report = RepeatSearch(block_bytes=200, fan_out=4).report(
        make_corpus_df(spark, rows)
    )
    assert_same_rows(collect_report_rows(report), brute_force_repeats(rows))


@pytest.mark.parametrize("n_destinations, fan_out", [(1, 2), (8, 8), (9, 8), (100, 5)])
def test_a_route_arrives_and_keeps_every_group_within_the_fan_out(
    n_destinations, fan_out
):
    route = Route.to(n_destinations, fan_out)
    size = route.radix**route.n_hops
    assert size >= n_destinations
    places, destinations = np.divmod(np.arange(size * size), size)
    for hop in range(route.n_hops):
        stops = route.stops(hop, places, destinations)
        for ends in np.unique([places, stops], axis=1):
            assert np.bincount(ends).max() <= fan_out
        places = stops
    assert np.array_equal(places, destinations)


def test_forty_nine_bytes_stay_and_windows_do_not_cross_documents(spark):
    run = "".join(f"{n:02}" for n in range(25))
    rows = [
        (1, run[:30]),
        (2, run[30:]),
        (3, run),
        (4, f"[{run[1:]}]"),
        (5, f"<{run}>"),
    ]
    kept = (
        RepeatSearch()
        .report(make_corpus_df(spark, rows).coalesce(1))
        .select("doc_id", "kept")
    )
    assert_same_rows(kept, [*((n, text.encode()) for n, text in rows[:4]), (5, b"<>")])


def test_shortened_texts_are_valid_and_emptied_documents_go(spark):
    # The two accents share their first byte, and the two signs their last.
    unchanged = [(1, f"©{SHARED_TEXT}é"), (4, None), (5, ""), (None, SHARED_TEXT)]
    rows = [*unchanged, (2, f"left é{SHARED_TEXT}è right"), (3, SHARED_TEXT)]
    shortened = RepeatSearch().drop_repeats(make_corpus_df(spark, rows))
    assert_same_rows(
        shortened, with_conflicting_columns([*unchanged, (2, "left  right")])
    )


def test_repeats_within_a_document_go_only_if_an_earlier_one_holds_them(monkeypatch):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_SORT", 700)
    periodic = (
        f"{SHARED_TEXT}|" * 5 + "abc" * 200 + "=" * 300 + generate_text(9, 30) * 3
    )
    earlier = SHARED_TEXT[20:90] + "bca" * 17
    blocks = [[(5, periodic), (5, periodic[9:]), (6, periodic)], [(1, earlier)]]
    expected = [
        size - len(kept)
        for _, size, _, kept in brute_force_repeats(blocks[0] + blocks[1])
    ]
    assert count_removed_bytes(blocks) == expected


def test_without_the_suffix_arrays_nothing_is_removed(monkeypatch):
    blocks = [
        [(n, SHARED_TEXT + "=" * 99) for n in range(first, 9, 2)] for first in (0, 1)
    ]
    assert sum(count_removed_bytes(blocks)) == 8 * len(
        encode_utf8(SHARED_TEXT) + b"=" * 99
    )
    monkeypatch.setattr(
        repeats, "window_classes", lambda _, counts, __: np.arange(counts.sum())
    )
    assert sum(count_removed_bytes(blocks)) == 0


@pytest.mark.parametrize(
    "blocks",
    [[[(7, "=" * 4_000_000)]], [[(7, "=" * 10 + SHARED_TEXT[:50])] * 25_000] * 4],
    ids=["periodic text", "identical rows"],
)
def test_no_task_swells_with_the_copies_in_one_document(blocks):
    peaks = {}

    def measured(task, *given):
        tracemalloc.start()
        result = task(*given)
        peaks[task.__name__] = max(
            peaks.get(task.__name__, 0), tracemalloc.get_traced_memory()[1]
        )
        tracemalloc.stop()
        return result

    (_, text), *_ = blocks[0]
    first, *others = count_removed_bytes([[(1, text[:100])], *blocks], measured)
    assert first == 0 and set(others) == {len(encode_utf8(text))}
    assert peaks["search_passages"] < 1 << 20 and max(peaks.values()) < 80 << 20


def test_corpora_without_windows(spark, empty_corpus):
    assert RepeatSearch().report(empty_corpus).collect() == []
    assert collect_report_rows(
        RepeatSearch().report(make_corpus_df(spark, [(1, None)]))
    ) == [(1, 0, [], b"")]


def test_the_query_matches_a_dictionary_of_all_windows(spark, data_dir, stored_rows):
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force_repeats(stored_rows)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
