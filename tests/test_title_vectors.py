"""Test k-means, PCA and clustering metrics against dense NumPy references."""

import re
from dataclasses import dataclass

import numpy as np
import pytest
from citeloom.operators import blocks
from citeloom.operators.centres import CentreIndex
from citeloom.plans import text
from citeloom.sources.title_folders import read_title_folders
from citeloom.storage import create_local_df
from tests.support import (
    assert_same_rows,
    collect_tuples,
)


@dataclass
class DenseCorpus:
    """A dense document-term matrix, with documents and terms sorted in ascending order."""

    ids: list[int]
    terms: list[str]
    vectors: np.ndarray
    labels: np.ndarray
    categories: np.ndarray

    def cost(self, assignments: np.ndarray) -> float:
        clusters = (
            self.vectors[assignments == cluster_id] for cluster_id in set(assignments)
        )
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    def cost_by_label(self) -> float:
        top_labels = np.argsort(-np.bincount(self.labels), kind="stable")[:8]
        return self.cost(np.where(np.isin(self.labels, top_labels), self.labels, -1))

    def assert_is_projection(self, xy: np.ndarray) -> None:
        centred = self.vectors - self.vectors.mean(axis=0)
        exact_variance = np.cumsum(
            np.linalg.eigvalsh(centred @ centred.T / len(centred))[:-3:-1]
        )
        explained_variance = np.cumsum(xy.var(axis=0))
        assert np.abs(xy.mean(axis=0)).max() < 1e-9
        assert np.all(explained_variance >= 0.995 * exact_variance) and np.all(
            explained_variance <= exact_variance * (1 + 1e-9)
        )


@pytest.fixture(scope="module")
def dense(spark, data_dir) -> DenseCorpus:
    ids, _, categories, labels = zip(
        *sorted(collect_tuples(text.labelled_corpus(spark, data_dir)))
    )
    doc_ids, terms, weights = zip(*collect_tuples(text.tfidf_weights(spark, data_dir)))
    vocabulary, columns = np.unique(terms, return_inverse=True)
    vectors = np.zeros((len(ids), len(vocabulary)))
    vectors[np.searchsorted(ids, doc_ids), columns] = weights
    return DenseCorpus(
        list(ids), vocabulary.tolist(), vectors, np.array(labels), np.array(categories)
    )


def collect_value_matrix(df) -> np.ndarray:
    """Collect the rows sorted by the first column and return the other columns as an array."""
    return np.array([row[1:] for row in sorted(collect_tuples(df))])


def reference_homogeneity(contingency: np.ndarray) -> float:
    """Compute the homogeneity score from a labels-by-clusters contingency matrix."""

    def entropy(counts: np.ndarray) -> float:
        return -sum(n * np.log(n / counts.sum()) for n in counts if n)

    label_entropy = entropy(contingency.sum(axis=1))
    return (
        1 - sum(map(entropy, contingency.T)) / label_entropy if label_entropy else 1.0
    )


def test_titles_without_shared_terms_are_assigned_to_min_norm_centroid(
    spark, either_path
):
    centroid_entries = [(0, "aa", 1.0), (1, "bb", 0.5), (2, "cc", 0.5), (3, "aa", 1.0)]
    index = CentreIndex.of(
        create_local_df(
            spark, centroid_entries, "cluster int, term string, weight double"
        )
    )
    doc_entries = [(0, "aa", 1.0), (1, "zz", 1.0), (2, "cc", 1.0)] + [
        (n, None, None) for n in range(4)
    ]
    nearest = index.nearest(
        create_local_df(spark, doc_entries, "doc_id long, term string, weight double")
    )
    assert_same_rows(nearest, [(0, 0, 0.0), (1, 1, 1.25), (2, 2, 0.25), (3, 1, 0.25)])
