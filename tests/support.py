"""Helpers for reading test tables, comparing results and providing streaming input."""

import math
import os
import random
import tracemalloc
import unicodedata
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from citeloom.sources.tables import read_table
from citeloom.storage import create_local_df

START = datetime(2024, 3, 4, 6, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def measure_peak_memory(function):
    """Call ``function`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return function(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def evaluate_column_function(spark: SparkSession, function, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_local_df(spark, list(enumerate(texts)), "n int, text string")
    return [
        value for _, value in sorted(collect_tuples(df.select("n", function(df.text))))
    ]


def make_words_df(spark: SparkSession, *words: str) -> DataFrame:
    return create_local_df(spark, [(word,) for word in words], "word string")


def find_character_runs(text: str, categories: str) -> list[str]:
    """Return the maximal runs of underscores and characters in the given Unicode categories."""
    grouped = groupby(
        text, lambda c: c == "_" or unicodedata.category(c)[0] in categories
    )
    return ["".join(run) for is_word, run in grouped if is_word]


def make_synthetic_titles(n: int) -> list[tuple[int, str]]:
    """Generate ``n`` synthetic titles; title ``i`` uses only the vocabulary of topic ``i % 3``."""
    rng = random.Random(0)
    vocabularies = [[first + second * 2 for second in "mnopqrst"] for first in "abc"]
    return [(i, " ".join(rng.choices(vocabularies[i % 3], k=8))) for i in range(n)]


def pairwise_squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with the diagonal set to infinity."""
    squared_distances = np.array(
        [((vectors - vector) ** 2).sum(axis=1) for vector in vectors]
    )
    np.fill_diagonal(squared_distances, np.inf)
    return squared_distances


def compute_trustworthiness(
    vectors: np.ndarray, embedding: np.ndarray, k: int = 10
) -> float:
    """Score how well embedded neighbours match the original ones (Venna and Kaski, 2001)."""
    assert np.isfinite(embedding).all()
    rank_penalty, n = 0, len(vectors)
    for original, embedded in zip(
        pairwise_squared_distances(vectors), pairwise_squared_distances(embedding)
    ):
        ranks = (
            np.searchsorted(
                np.sort(original), original[np.argpartition(embedded, k)[:k]]
            )
            + 1
        )
        rank_penalty += np.maximum(ranks - k, 0).sum()
    return 1 - 2 * rank_penalty / (n * k * (2 * n - 3 * k - 1))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that the rows match in any order, tolerating rounding in floating-point sums."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        expected = result.fetchall()
    assert expected
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Deliveries:
    """A Parquet file source for streaming tests; each ``add`` call produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.count = 0
        folder.mkdir()

    def add(self, rows) -> "Deliveries":
        path = self.folder / f"{self.count}.parquet"
        values = [tuple(row.values()) if isinstance(row, dict) else row for row in rows]
        pq.write_table(create_local_df(self.spark, values, self.schema).toArrow(), path)
        os.utime(path, (START.timestamp() + self.count,) * 2)
        self.count += 1
        return self

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


def run_with_crash_and_replay(make_job, source: Deliveries):
    """Run a job, crashing after each micro-batch is applied but before commit to force a replay."""
    crashed_batch_ids = set()
    while True:
        job = make_job()
        apply = job.apply

        def apply_then_crash(batch_df, batch_id, apply=apply):
            apply(batch_df, batch_id)
            if batch_id not in crashed_batch_ids:
                crashed_batch_ids.add(batch_id)
                raise RuntimeError("simulated crash")

        job.apply = apply_then_crash
        try:
            job.catch_up(source.stream())
        except Exception as error:
            if "simulated crash" not in str(error):
                raise
        else:
            assert len(crashed_batch_ids) == source.count
            return job
