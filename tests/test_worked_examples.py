"""Test the predefined queries on small synthetic tables against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from citeloom.plans import feed, graph, text
from citeloom.sources.tables import ARTICLE_COLUMNS, SCHEMAS
from citeloom.storage import create_local_df
from tests.citation_cases import make_deletion_xml, make_gzipped_xml, make_record_xml
from tests.support import START, START_MS, assert_same_rows, timestamp_at


def make_article_row(doc_id: int, source_file: str, pmid: str, **columns: str) -> tuple:
    return doc_id, source_file, pmid, *map(columns.get, ARTICLE_COLUMNS[1:])


def make_paper_row(
    doc_id, source_file, pmid, journal, pub_types, title, reference_ids
) -> tuple:
    columns = {
        "nlm_unique_id": journal,
        "pub_types": pub_types,
        "reference_ids": reference_ids,
    }
    return make_article_row(doc_id, source_file, pmid, article_title=title, **columns)


def make_record_with_authors(pmid: str, authors: str, *reference_ids: str) -> str:
    name_template = (
        "<LastName>{0}</LastName><ForeName>{0}</ForeName><Initials>{0}</Initials>"
    )
    authors_xml = "".join(
        f"<Author>{name_template.format(letter)}</Author>" for letter in authors
    )
    return make_record_xml(
        pmid, *reference_ids, article=f"<AuthorList>{authors_xml}</AuthorList>"
    )


FIRST_FEED_FILE = make_gzipped_xml(
    make_record_with_authors("1", "ABA", "1", "2"),
    make_record_with_authors("2", "A", "1", "1"),
    make_record_with_authors("3", "Z", "1"),
    make_record_with_authors("4", "Z", "2"),
)
SECOND_FEED_FILE = make_gzipped_xml(
    make_record_with_authors("3", "C", "2", "99"),
    make_deletion_xml("4"),
    make_record_xml("5", "1"),
)
INPUT_TABLES = {
    "articles": [
        make_paper_row(1, "f1", "1", "J1", "Research Paper", "Mice sleep", "2,3,3"),
        make_paper_row(2, "f1", "2", "J1", "Review", "The sleep of cells, cells", "3"),
        make_paper_row(3, "f1", "3", "J1", "Review", "", "9"),
        make_paper_row(4, "f2", "3", "J2", "research paper", "Cells", "9,10.1/x"),
    ],
    "edges": [
        ("1", "2", "f1"),
        ("1", "2", "f1"),
        ("1", "2", "f2"),
        ("1", "3", "f1"),
        ("3", "3", "f2"),
        ("3", "doi", "f2"),
        ("", "2", "f2"),
    ],
    "edge_lines": [
        ("a", timestamp_at(0), 1, "1,2"),
        ("a", timestamp_at(0), 2, "4,2"),
        ("b", timestamp_at(45), 1, "1,2"),
        ("b", timestamp_at(45), 2, "1,3"),
    ],
    "listing_polls": [
        (
            "x/",
            timestamp_at(0),
            '<a href="a.xml.gz"><a href="a.xml.gz"><a href="a.md5">',
        ),
        ("x/", timestamp_at(10), '<a href="a.xml.gz"><a href="c.xml.gz">'),
    ],
    "link_ledger": [("a.xml.gz",), ("d.xml.gz",), (None,)],
    "link_messages": [(offset, 0, START, None, b"x/a.xml.gz") for offset in (0, 0, 1)],
    "citation_files": [
        ("b.xml.gz", START, SECOND_FEED_FILE),
        ("a.xml.gz", timestamp_at(9), FIRST_FEED_FILE),
        ("c.xml.gz", START, b""),
    ],
    "stop_words": [("the", "topic"), ("of", "topic")],
    "lexicon": [("mice", "mouse", "NOUN"), ("cells", "cell", "NOUN")],
}
EARLY, LATE = START_MS + 20_000, START_MS + 60_000
EXPECTED_RESULTS = {
    feed.extract_links: [
        ("x/", "a.xml.gz", 3, timestamp_at(0), timestamp_at(10)),
        ("x/", "a.md5", 1, timestamp_at(0), timestamp_at(0)),
        ("x/", "c.xml.gz", 1, timestamp_at(10), timestamp_at(10)),
    ],
    feed.feed_reconciliation: [
        ("a.xml.gz", True, True, 2, True),
        ("b.xml.gz", False, False, 0, True),
        ("c.xml.gz", True, False, 0, False),
        ("d.xml.gz", False, True, 0, False),
    ],
    graph.distinct_edges: [("1", "2", 3, 2), ("1", "3", 1, 1), ("3", "3", 1, 1)],
    graph.citation_degrees: [("1", 0, 2, False), ("2", 1, 0, False), ("3", 2, 1, True)],
    graph.citation_components: [("1", "1", 3, 3), ("2", "1", 3, 3), ("3", "1", 3, 3)],
    graph.co_cited_papers: [("2", 1, "3", 1), ("3", 1, "2", 1)],
    graph.rank_contributions: [
        ("1", "2", 0.5, 1),
        ("1", "3", 0.5, 1 / 3),
        ("3", "3", 1, 2 / 3),
    ],
    graph.top_ranked_articles: [
        ("Review", 1, "2", "The sleep of cells, cells", 1, 0.5),
        ("research paper", 1, "3", "Cells", 2, 1.5),
    ],
    graph.journal_ranks: [("J1", 2, 1, 1, 0.5), ("J2", 1, 1, 2, 1.5)],
    graph.journal_citation_flows: [
        ("J1", "J1", 1, 0.5),
        ("J1", "J2", 2, 1.5),
        ("J2", "0", 1, 1.0),
    ],
    graph.rank_text_history: [
        ("2", 2, EARLY, LATE, 2.5, 2.0, 0.5),
        ("3", 1, LATE, LATE, 0.5, 0.5, 0.5),
    ],
    graph.author_impact: [
        ("A A A", 2, 5, 3.5, 2),
        ("B B B", 1, 3, 2.5, 1),
        ("C C C", 1, 0, 0, 0),
    ],
    text.category_titles: [(1, "Mice sleep")],
    text.distinct_categories: [
        ("Research Paper", 1, 0),
        ("Review", 1, 1),
        ("research paper", 1, 2),
    ],
    text.build_dictionary: [("mouse", 0, 1, 1), ("sleep", 1, 2, 2), ("cell", 2, 2, 3)],
    text.bag_of_words: [(1, 0, 1), (1, 1, 1), (2, 1, 1), (2, 2, 2), (4, 2, 1)],
}


def write_input_tables(spark, output_dir, tables) -> str:
    for name, rows in tables.items():
        arrow_table = create_local_df(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    return write_input_tables(spark, tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert_same_rows(query(spark, tiny_dir), EXPECTED_RESULTS[query])


def test_merged_bigram_and_next_word_form_trigram(spark, tmp_path):
    # After merging "aa bb", the vocabulary has 2,503 entries: 2,500 one-word titles,
    # two more unigrams and one bigram.
    digits_to_letters = str.maketrans("0123456789", "klmnopqrst")
    titles = ["aa bb cc"] * 10 + [
        f"{n:04}".translate(digits_to_letters) for n in range(2_500)
    ]
    rows = [
        make_article_row(n, "f", str(n), article_title=title)
        for n, title in enumerate(titles)
    ]
    trigrams_df = text.trigram_phrases(
        spark, write_input_tables(spark, tmp_path, {"articles": rows})
    )
    assert_same_rows(trigrams_df, [("aa_bb", "cc", 10, 10, 10, (10 - 5) * 2_503 / 100)])
