"""Queries that parse, export and cluster files of 2D points."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import cure, points
from citeloom.sources import line_files
from citeloom.sources.tables import read_table, stream_table
from citeloom.storage import save_table, new_scratch_path
from citeloom.streaming.models import IncrementalCure, StreamingKMeans

N_STREAMING_CLUSTERS = 9


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.points_of_lines(read_table(spark, data_dir, "point_lines"))


def _fit_cure_model(spark: SparkSession, data_dir: str) -> cure.CureModel:
    return cure.CureModel.of_chunks(cure_local(spark, data_dir), "file_name")


def points_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse coordinates from the point files and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, "point_lines")
    quarantine_path = f"{output_dir or new_scratch_path(spark, 'points')}/quarantine"
    save_table(points.malformed_lines(lines_df), quarantine_path)
    return points.points_of_lines(lines_df).select("point_id", "file_name", "x", "y")


def points_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the points to files of bounded size and read them back."""
    export_path = f"{output_dir or new_scratch_path(spark, 'export')}/points"
    line_files.write_points(_read_points(spark, data_dir), export_path)
    return line_files.read_points(spark, export_path)


def cure_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative points of seven CURE clusters per point file."""
    return cure.chunk_representatives(_read_points(spark, data_dir), "file_name")


def cure_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the per-file representatives into one CURE model, then save and return it."""
    return _fit_cure_model(spark, data_dir).save(
        spark, output_dir or new_scratch_path(spark, "cure")
    )


def cure_assign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each point to a CURE cluster, and save the assignments, cluster sizes and means."""
    base_dir = output_dir or new_scratch_path(spark, "cure")
    points_df = _read_points(spark, data_dir).select("point_id", "x", "y")
    assignments_df = save_table(
        _fit_cure_model(spark, data_dir).assign(points_df), f"{base_dir}/assignments"
    )
    save_table(points.cluster_means(assignments_df), f"{base_dir}/cluster_means")
    return assignments_df.select("point_id", "cluster", "distance")


def incremental_cure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a CURE model incrementally from the point file stream and return the latest model."""
    job = IncrementalCure(
        spark, output_dir or new_scratch_path(spark, "incremental-cure")
    )
    job.catch_up(stream_table(spark, data_dir, "point_lines"))
    return job.model.read()


def stream_minibatch_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update nine k-means centroids with each 20-second batch of the point stream."""
    initial_centroids = points.first_positions(
        _read_points(spark, data_dir), N_STREAMING_CLUSTERS
    )
    job = StreamingKMeans(
        spark,
        output_dir or new_scratch_path(spark, "streaming-kmeans"),
        initial_centroids,
    )
    job.catch_up(stream_table(spark, data_dir, "point_lines"))
    return job.centres()
