import math
from collections import defaultdict

import numpy as np
import pytest
from citeloom.plans import points as plans
from citeloom.storage import create_local_df
from tests import plain_cure
from tests.support import assert_same_rows, table, collect_tuples

POINT_SCHEMA = "chunk string, point_id long, x double, y double"


def make_blobs(points_per_blob: int) -> np.ndarray:
    centres = np.repeat([[10.0 * n, n % 2] for n in range(7)], points_per_blob, axis=0)
    return centres + np.random.default_rng(0).normal(0, 0.3, centres.shape)


@pytest.fixture(scope="module")
def files(spark, data_dir) -> dict[str, dict[int, tuple]]:
    points_by_file = defaultdict(dict)
    for point_id, file_name, x, y in collect_tuples(plans.points_scan(spark, data_dir)):
        points_by_file[file_name][point_id] = (x, y)
    return dict(sorted(points_by_file.items()))


def test_incremental_model_matches_brute_force(spark, data_dir, files):
    arrivals = sorted(
        (row["arrived_at"], row["file_name"]) for row in table(data_dir, "point_lines")
    )
    ordered_files = [
        files[name] for name in dict.fromkeys(n for _, n in arrivals) if name in files
    ]
    assert_same_rows(
        plans.incremental_cure(spark, data_dir),
        plain_cure.reference_incremental_model_rows(ordered_files),
    )
