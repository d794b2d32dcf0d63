"""Scratch storage and idempotent writes on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The characters that Spark percent-encodes in partition directory names, and the partition name
# it uses for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_GLOB_CHARACTERS = re.compile(r"[\\{}\[\]*?]")
# Above this many paths, one directory listing is cheaper than an existence check per path.
_MAX_INDIVIDUAL_PATH_CHECKS = 100

# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems both support.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


class UnsupportedFileSystemError(ValueError):
    """Raised when a path is on a file system that Spark can read but PyArrow cannot."""


class _ScratchScopeState:
    """Tracks the folders created in the current ``scratch_scope``.

    Pickles as an empty instance, so copies shipped to executors carry no state.
    """

    def __init__(self):
        self.made: ContextVar[list[str] | None] = ContextVar("made", default=None)

    def __reduce__(self):
        return type(self), ()


_scope_state = _ScratchScopeState()


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="citeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``folder`` contains anything but Spark output."""
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, folder)
    if fs.exists(hadoop_path):
        spark_outputs = (
            fs.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")) or []
        )
        if len(spark_outputs) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds files that are not the result of a job."
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``df`` and read it back."""
    safe_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in ``folder``, computing and saving it first if missing or incomplete."""
    if is_complete(spark, folder):
        return spark.read.parquet(folder)
    return save_table(compute(), folder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table that survives executor loss."""
    return save_table(
        df, _register_scratch_folder(new_scratch_path(df.sparkSession, "stage"))
    )


def stage_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Stage ``df`` partitioned by ``column`` to enable partition pruning."""
    folder = _register_scratch_folder(new_scratch_path(df.sparkSession, "stage"))
    df.write.partitionBy(column).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def stage_bucketed(
    df: DataFrame, column: str, n_partitions: int, buckets_per_partition: int = 1
) -> DataFrame:
    """Stage ``df`` bucketed by ``column`` so that grouping by it avoids a shuffle.

    ``df`` should already be hash-partitioned by ``column`` into ``n_partitions``, each of which
    is split into ``buckets_per_partition`` buckets. Otherwise every task writes a file per bucket.

    Spark only reads bucketing metadata from the catalog, so the table is registered there until
    its DataFrame is resolved. It is an external table, so dropping it keeps the data files.
    """
    spark = df.sparkSession
    table_name = f"citeloom_stage_{uuid.uuid4().hex}"
    folder = resolve_path(
        spark, _register_scratch_folder(new_scratch_path(spark, "stage"))
    )
    original_max_writers = spark.conf.get(_MAX_CONCURRENT_WRITERS_CONF)
    # With this limit, a task only falls back to sorting if it sees more buckets than expected.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, buckets_per_partition + 1)
    try:
        df.write.bucketBy(n_partitions * buckets_per_partition, column).saveAsTable(
            table_name, "parquet", path=folder
        )
        return spark.table(table_name)
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, original_max_writers)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def is_scratch_arrow_accessible(spark: SparkSession) -> bool:
    """Return whether Python workers can read the scratch tables with PyArrow."""
    return (
        _qualify_path(spark, get_scratch_root(spark)).toUri().getScheme()
        in _ARROW_SCHEMES
    )


def stage_partitioned_for_arrow(df: DataFrame, column: str) -> str:
    """Stage ``df`` partitioned by ``column`` and return its PyArrow URI for Python workers."""
    folder = _register_scratch_folder(new_scratch_path(df.sparkSession, "shared"))
    df.write.partitionBy(column).parquet(folder)
    return to_arrow_uri(df.sparkSession, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to scratch storage.

    Use instead of ``stage`` for binary blocks, which do not benefit from a columnar format.
    """
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_scratch_folder(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


class DoubleBufferedStage:
    """Stages the results of an iterative job by alternating between two scratch folders.

    Each staged table is overwritten two ``stage`` calls later.
    """

    def __init__(self, spark: SparkSession):
        self._folders = [
            _register_scratch_folder(new_scratch_path(spark, "relay")) for _ in range(2)
        ]

    def stage(self, df: DataFrame) -> DataFrame:
        self._folders.reverse()
        return save_table(df, self._folders[0])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables and checkpoints created within this scope."""
    created_folders: list[str] = []
    token = _scope_state.made.set(created_folders)
    try:
        yield
    finally:
        _scope_state.made.reset(token)
        for folder in created_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def _register_scratch_folder(folder: str) -> str:
    if (created_folders := _scope_state.made.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for several actions. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation.

    Unlike a parallelized list, it needs no Python worker to evaluate.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path for this session, in the format Spark reports paths."""
    return _qualify_path(spark, path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that PyArrow can open on any node."""
    scheme, remainder = _qualify_path(spark, path).toUri().toASCIIString().split(":", 1)
    if scheme not in _ARROW_SCHEMES:
        raise UnsupportedFileSystemError(
            f"{path} is on none of these: {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{_ARROW_SCHEMES[scheme]}:{remainder}"


def _qualify_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.toUri().getScheme() and hadoop_path.toUri().getAuthority():
        return hadoop_path
    return _get_fs_and_path(spark, path)[0].makeQualified(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_existing_children(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``.

    Short lists are checked path by path to avoid a directory listing.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if len(names) > _MAX_INDIVIDUAL_PATH_CHECKS and fs.exists(hadoop_path):
        existing_names = {
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        }
        return [f"{folder}/{name}" for name in names if name in existing_names]
    return [f"{folder}/{name}" for name in names if exists(spark, f"{folder}/{name}")]


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_or_empty(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return create_local_df(spark, [], schema)
    with listing_by_cores(spark):
        return (
            spark.read.format(file_format)
            .schema(schema)
            .options(**options or {})
            .load(folder)
        )


@contextmanager
def listing_by_cores(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery with one task per core instead of one per directory.

    Has no effect if the listing parallelism is already configured.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_CONF)


def get_partition_path(folder: str, column: str, value: object) -> str:
    """Return the path of the Hive-style partition for ``column = value``."""
    return f"{folder}/{_format_partition_name(column, value)}"


def find_existing_partitions(
    spark: SparkSession, folder: str, column: str, values: Sequence[object]
) -> list[str]:
    """Return the paths of the existing partitions for the given ``values``."""
    return find_existing_children(
        spark, folder, [_format_partition_name(column, value) for value in values]
    )


def _format_partition_name(column: str, value: object) -> str:
    escaped_value = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped_value or DEFAULT_PARTITION_NAME}"


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    *partition_cols: str,
    covering: DataFrame | None = None,
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged.

    ``covering`` lists the values of the first partition column that are in scope for this write.
    Any of those partitions that exist but have no rows in ``df`` are emptied to clear stale data.
    """
    spark = df.sparkSession
    table_existed = exists(spark, folder)

    def make_writer(output_df: DataFrame):
        return (
            output_df.write.mode("overwrite")
            .format(file_format)
            .options(**options or {})
        )

    make_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).save(folder)
    if covering is None or not table_existed:
        return
    key = partition_cols[0]
    stale_keys_df = (
        covering.select(key)
        .distinct()
        .join(df.select(key).distinct(), key, "left_anti")
    )
    stale_values = stale_keys_df.toArrow()[key].to_pylist()
    for partition_path in find_existing_partitions(spark, folder, key, stale_values):
        make_writer(create_local_df(spark, [], df.drop(*partition_cols).schema)).save(
            partition_path
        )
