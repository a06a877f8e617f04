"""Executor-side file access, so file listings never have to be collected in a single process."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cardsieve.sources

ROWS_PER_BATCH = 10_000

# Maps Hadoop S3 config keys (without the `fs.s3a.` prefix) to Arrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(cardsieve.sources)


def resolve_filesystem(
    spark: SparkSession, root: str
) -> tuple[Callable[[], fs.FileSystem], str]:
    """Resolve a qualified path to a session-configured filesystem factory and a path on that filesystem."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", root).groups()
    if scheme == "file":
        return fs.LocalFileSystem, path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    if scheme in ("hdfs", "viewfs"):
        hdfs_conf = dict(
            hadoop_conf.getValByRegex(r"^(dfs|fs\.viewfs|hadoop\.security)\.")
        )
        return (
            partial(
                fs.HadoopFileSystem, f"{scheme}://{authority}", 0, extra_conf=hdfs_conf
            ),
            path,
        )
    if scheme in ("s3", "s3a"):
        options = {
            option: value
            for key, option in S3_OPTIONS.items()
            if (
                value := hadoop_conf.get(f"fs.s3a.bucket.{authority}.{key}")
                or hadoop_conf.get(f"fs.s3a.{key}")
            )
        }
        return partial(fs.S3FileSystem, **options), authority + path
    if scheme == "gs":
        return fs.GcsFileSystem, authority + path
    raise ValueError(
        f"a landing area cannot lie on {scheme}; use file, hdfs, viewfs, s3a or gs"
    )


def for_each_file(
    files_df: DataFrame,
    root: str,
    process_file: Callable[..., Iterable[tuple]],
    schema: str | StructType,
    spread: bool = True,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Call `process_file(filesystem, base_path, *columns)` on each input row and return the rows it yields.

    Input rows are small but slow to process, so by default they are repartitioned across all cores.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    filesystem_factory, base_path = resolve_filesystem(files_df.sparkSession, root)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem = filesystem_factory()
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(filesystem, base_path, *file.values())
        )
        while chunk := list(islice(rows, batch_rows)):
            yield pa.RecordBatch.from_arrays(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    if spread:
        files_df = files_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism
        )
    return files_df.mapInArrow(process_partition, schema)
