"""Test citation communities and MeSH heading co-occurrence against reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from citeloom.operators.publications import compute_heading_cooccurrence
from citeloom.plans import graph, records
from citeloom.storage import create_local_df, stage
from tests import citation_cases as cases
from tests.plain_louvain import reference_louvain, reference_modularity
from tests.support import START, assert_same_rows, table, collect_tuples


def test_community_modularity_is_close_to_sequential_louvain(spark, data_dir):
    pairs = [row[:2] for row in collect_tuples(graph.distinct_edges(spark, data_dir))]
    edges = {tuple(sorted(pair)) for pair in pairs if pair[0] != pair[1]}
    rows = collect_tuples(graph.citation_communities(spark, data_dir))
    members = defaultdict(list)
    for node, _, community, *_ in rows:
        members[community].append(node)
    assignments = {row[0]: row[2] for row in rows}
    degrees = Counter(n for edge in edges for n in edge)
    modularity = reference_modularity(edges, assignments)
    labels = {c: min(nodes) for c, nodes in members.items()}
    expected = [
        (
            node,
            degrees[node],
            labels[assignments[node]],
            len(members[assignments[node]]),
            modularity,
        )
        for node in {node for pair in pairs for node in pair}
    ]
    assert_same_rows(rows, expected)
    assert modularity > 0.93 * reference_modularity(edges, reference_louvain(edges))


def reference_cooccurrence_network(heading_lists) -> list[tuple]:
    heading_lists = [sorted(set(names)) for names in heading_lists if names]
    doc_freq = Counter(name for names in heading_lists for name in names)
    pair_counts = Counter(
        pair for names in heading_lists for pair in combinations(names, 2)
    )
    return [
        (
            a,
            b,
            n,
            doc_freq[a],
            doc_freq[b],
            n * len(heading_lists) / doc_freq[a] / doc_freq[b],
        )
        for (a, b), n in pair_counts.items()
    ]


def test_heading_cooccurrence_matches_dom_parser_reference(
    spark, data_dir, either_path
):
    heading_lists = [
        record["heading_list"]
        for record in cases.get_current_records(table(data_dir, "citation_files"))
    ]
    assert_same_rows(
        records.heading_cooccurrence(spark, data_dir),
        reference_cooccurrence_network(heading_lists),
    )


def test_heading_cooccurrence_uses_current_records_and_exact_names(spark):
    def make_record_with_headings(pmid: str, *names: str) -> str:
        headings = (
            f"<MeshHeading><DescriptorName>{n}</DescriptorName></MeshHeading>"
            for n in names
        )
        return cases.make_record_xml(
            pmid, citation=f"<MeshHeadingList>{''.join(headings)}</MeshHeadingList>"
        )

    older = cases.make_gzipped_xml(
        make_record_with_headings("1", "a", "old"),
        make_record_with_headings("2", "a", "gone"),
        make_record_with_headings("3"),
    )
    newer = cases.make_gzipped_xml(
        make_record_with_headings("1", "b, c", "a", "A", "a"),
        cases.make_deletion_xml("2"),
        make_record_with_headings("4", "a"),
    )
    files_df = create_local_df(
        spark, [("2", START, newer), ("1", START, older)], cases.FILE_SCHEMA
    )
    assert_same_rows(
        compute_heading_cooccurrence(files_df),
        reference_cooccurrence_network([["A", "a", "b, c"], ["a"]]),
    )
