"""Tests that text files round-trip unchanged and that rewriting them creates no duplicates."""

import ast
import csv
import random

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from citeloom.operators import corpus
from citeloom.plans import text as text_plans
from citeloom.sources import title_folders
from citeloom.storage import DEFAULT_PARTITION_NAME, create_local_df
from tests.support import assert_same_rows, table

# Synthetic strings that exercise edge cases in CSV and line parsers.
EDGE_CASE_STRINGS = [
    'a,"b"',
    "\\",
    '\\"',
    " x ",
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "007",
    "\0",
    "null",
    "é 架",
    "'",
]
EDGE_CASE_FILE_NAMES = [
    "a/b",
    "x, y",
    "100%",
    "%2F",
    "n=1",
    "Données",
    "Case",
    "case",
    " ",
    "007",
    "_x",
    "*",
    ".",
]
EDGE_SCHEMA = "source_file string, source string, target string"

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
edge_case_string_lists = st.lists(
    st.text(",\"'\\\r\nnr ()é#", min_size=1), min_size=40, max_size=80
)


def test_title_folders_limit_rows_per_file_partition_by_category_and_overwrite(
    spark, tmp_path
):
    output_dir = str(tmp_path / "titles")
    schema = "doc_id long, category string, title string"
    pairs = [
        (category, title)
        for category in [*EDGE_CASE_FILE_NAMES, DEFAULT_PARTITION_NAME]
        for title in EDGE_CASE_STRINGS
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    title_folders.write_title_folders(
        create_local_df(spark, [(0, "gone", "x")], schema), output_dir
    )
    title_folders.write_title_folders(
        create_local_df(spark, rows, schema), output_dir, titles_per_file=5
    )

    assert_same_rows(title_folders.read_title_folders(spark, output_dir), rows)
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert len(list(csv.reader(file))) <= 5
    for category in ("a/b", "*", "100%"):
        category_df = title_folders.read_category(spark, output_dir, category)
        assert_same_rows(category_df, [row for row in rows if row[1] == category])
        assert len(category_df.inputFiles()) == 3


def parse_expected_titles(files) -> list[tuple]:
    rows = []
    for path, content in files:
        *parent_dirs, file_name = path.split("/")
        if parent_dirs and content and not file_name.startswith(("_", ".")):
            lines = content.decode(errors="replace").split("\n")
            titles = enumerate((line.removesuffix("\r") for line in lines), 1)
            rows += [
                (path, line_number, parent_dirs[-1], title)
                for line_number, title in titles
                if title
            ]
    return rows


def test_text_corpus_matches_python_decoding(spark, data_dir):
    titles = parse_expected_titles(
        tuple(file.values()) for file in table(data_dir, "title_files")
    )
    categories = sorted({title[2] for title in titles})
    expected = [(*title[:3], categories.index(title[2]), title[3]) for title in titles]
    assert_same_rows(text_plans.labelled_dir_scan(spark, data_dir), expected)


def test_invalid_utf8_replacement_matches_python(spark):
    # Generate random, deliberately malformed UTF-8.
    rng = random.Random(0)
    alphabet = b"a\r\n\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff\x90"
    files = [(f"s/c/{n}", bytes(rng.choices(alphabet, k=12))) for n in range(2_000)]
    files += [(path, b"x") for path in ("top", "c/_SUCCESS", "c/.crc", "_c/name")] + [
        ("c/n", None)
    ]
    files_df = create_local_df(spark, files, "file_path string, content binary")
    assert_same_rows(
        corpus.explode_lines_with_category(files_df), parse_expected_titles(files)
    )


def test_reads_directory_tree_as_corpus(spark, tmp_path):
    (tmp_path / "Case Note").mkdir()
    (tmp_path / "Case Note" / "titles.txt").write_bytes(b"one\r\n\ntwo")
    lines_df = corpus.explode_lines_with_category(
        title_folders.read_text_files_recursive(spark, str(tmp_path))
    )
    assert_same_rows(
        lines_df.drop("file_path"), [(1, "Case Note", "one"), (3, "Case Note", "two")]
    )
