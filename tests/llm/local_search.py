"""Run the substring deduplication tasks sequentially in-process so they can be profiled."""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa

from citeloom.llm import parcels, repeats
from citeloom.llm.parcels import Route


def count_removed_bytes(
    blocks: list[list[tuple]], run_task: Callable = lambda task, *args: task(*args)
):
    """Count the bytes removed from each ``(doc_id, text)`` row, calling tasks via ``run_task``."""
    route = Route.to(2 * len(blocks), 1024)
    steps = repeats._Steps(50, 4096, route, route)
    serialized_blocks = list(map(_block, enumerate(blocks)))

    def count_block_anchors(block: pa.Table) -> pa.Table:
        return pa.concat_tables(map(pa.table, steps.tally_anchors(block.to_batches())))

    def sum_removed_bytes(block: pa.Table, results: pa.Table) -> list[int]:
        starts, stops = repeats._find_repeated_windows(
            parcels.unpack_messages(results, repeats._VERDICT_DTYPE)[1]
        )
        spans = repeats._build_block_report(
            repeats._load_block(block), starts, stops + 49
        )["removed"]
        return [
            sum(span["end"] - span["start"] for span in row_spans)
            for row_spans in spans.to_pylist()
        ]

    partial_counts = _group_by_destination(
        [run_task(count_block_anchors, block) for block in serialized_blocks]
    )
    levels = _group_by_destination(
        [
            run_task(steps.count_anchors, messages)
            for messages in partial_counts.values()
        ]
    )
    passages = _group_by_destination(
        [
            run_task(steps.deal_passages, block, levels[i])
            for i, block in enumerate(serialized_blocks)
        ]
    )
    results = _group_by_destination(
        [run_task(steps.search_passages, 1, messages) for messages in passages.values()]
    )
    return [
        n_bytes
        for i, block in enumerate(serialized_blocks)
        for n_bytes in run_task(sum_removed_bytes, block, results[~i])
    ]


def _block(indexed_rows: tuple[int, list[tuple]]) -> pa.Table:
    block_id, rows = indexed_rows
    batch = pa.record_batch(list(map(list, zip(*rows))), ["doc_id", "text"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.table({"block": [block_id], "rows": [sink.getvalue().to_pybytes()]})


def _group_by_destination(task_outputs: list[pa.Table]) -> dict[int, pa.Table]:
    rows = pa.concat_tables(task_outputs).combine_chunks()
    indices_by_dest = defaultdict(list)
    for i, dest in enumerate(rows["recipient"].to_pylist()):
        indices_by_dest[dest].append(i)
    return defaultdict(
        rows.schema.empty_table,
        {dest: rows.take(indices) for dest, indices in indices_by_dest.items()},
    )
