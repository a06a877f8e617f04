"""The landing area: a root directory with one folder per office, where feed files are delivered.

Files directly under the root have an empty folder name. Listing, reading and archiving all run
on the executors.
"""

from __future__ import annotations

import itertools
import posixpath
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from cardsieve.concurrency import run_concurrently
from cardsieve.operators.file_catalog import FORMATS, WORKBOOK_FORMAT, archive_name
from cardsieve.operators.keyed import union_all
from cardsieve.schemas import FEED_FIELDS, FILE_ROW, to_ddl
from cardsieve.scratch import materialize
from cardsieve.sources.delimited import read_delimited
from cardsieve.sources.remote_files import resolve_filesystem, for_each_file
from cardsieve.sources.workbooks import read_workbooks
from cardsieve.storage import Location

LISTING_SCHEMA = (
    "directory string, folder string, file_name string, size bigint, modified_ns bigint"
)

# When unpacking, a name that is not a valid path component is replaced by this prefix and its hash.
# A hashed folder's original name is stored in a sidecar file inside it.
HASHED_NAME_PREFIX = "name-sha256-"
NAME_FILE = ".folder-name"
MAX_NAME_BYTES = 255

# Archive subfolder for files superseded by a newer file with the same path.
REPLACED_FOLDER = "replaced"


class Landing:
    """Access to the landing area. `folder` equals the on-disk `directory` unless `unpack` hashed the name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified
        resolve_filesystem(spark, self.root)

    def list_files(self) -> DataFrame:
        """List all pending files, regardless of size or folder name."""
        return self._listings(self.spark.range(1, numPartitions=1))

    def watch(self) -> DataFrame:
        """Return a stream in which each micro-batch lists the files pending at trigger time.

        Spark's file source processes each path only once, so it would miss redelivered files.
        """
        rate_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return self._listings(rate_reader.load())

    def read(
        self, catalog_df: DataFrame, formats: Iterable[str] = FORMATS
    ) -> DataFrame:
        """Read and materialize the catalogued files as rows matching `schemas.FILE_ROW`.

        `formats` must cover every format in the catalog. `cells` holds the feed's fields in their
        declared order. An unreadable file yields only row 0 and does not fail the other files.
        """
        readers = {
            (
                self.read_workbooks
                if data_format == WORKBOOK_FORMAT
                else self.read_delimited
            )
            for data_format in formats
        }
        materialized_dfs = run_concurrently(
            self.spark,
            *(
                lambda reader=reader: materialize(reader(catalog_df))
                for reader in readers
            ),
        )
        return (
            union_all(materialized_dfs)
            if materialized_dfs
            else self.spark.createDataFrame([], to_ddl(FILE_ROW))
        )

    def read_workbooks(self, catalog_df: DataFrame) -> DataFrame:
        return read_workbooks(
            _with_fields(catalog_df.where(col("data_format") == WORKBOOK_FORMAT)),
            self.root,
        )

    def read_delimited(self, catalog_df: DataFrame) -> DataFrame:
        return read_delimited(
            _with_fields(catalog_df.where(col("data_format") != WORKBOOK_FORMAT)),
            self.root,
        )

    def archive(self, files_df: DataFrame) -> int:
        """Move processed files to their archive paths, based on `error`, and return the number moved.

        An existing file at the target path is not overwritten: it is moved to the adjacent
        `replaced` folder, under the numbered name used by the archive manifest. Files that are
        missing or have changed since they were listed are skipped, so task retries are idempotent
        and a file redelivered in the meantime is left for a later load.
        """
        moves_df = files_df.select(
            "directory",
            "file_name",
            "size",
            "modified_ns",
            archive_name().alias("target"),
        )
        return for_each_file(moves_df, self.root, _archive, "moved boolean").count()

    def unpack(self, packed_df: DataFrame) -> int:
        """Write (folder, file_name, content) rows as files and return the number written."""
        folders_df = packed_df.select("folder").distinct()
        entries_df = packed_df.select("folder", "file_name", "content").unionByName(
            folders_df, allowMissingColumns=True
        )
        return for_each_file(entries_df, self.root, _unpack, "written boolean").count()

    def _listings(self, triggers_df: DataFrame) -> DataFrame:
        root_df = triggers_df.select(lit("").alias("directory"))
        directories_df = for_each_file(
            root_df, self.root, _list_directories, "directory string", spread=False
        )
        return for_each_file(directories_df, self.root, _list_files, LISTING_SCHEMA)


def _with_fields(catalog_df: DataFrame) -> DataFrame:
    """Add `fields`, the header names required by each file's feed."""
    fields_by_feed = create_map(
        *[lit(x) for feed, fields in FEED_FIELDS.items() for x in (feed, list(fields))]
    )
    return catalog_df.withColumn("fields", fields_by_feed[col("info_type")])


def _to_safe_name(name: str) -> str:
    """Return `name` if it is a valid, unreserved path component, otherwise a unique hashed name."""
    is_valid = 0 < len(name.encode()) <= MAX_NAME_BYTES and not re.search(
        r"[/:\x00]|\A\.\.?\Z", name
    )
    if is_valid and name != NAME_FILE and not name.startswith(HASHED_NAME_PREFIX):
        return name
    return HASHED_NAME_PREFIX + sha256(name.encode()).hexdigest()


def _list_directories(
    filesystem: FileSystem, base: str, root_name: str
) -> Iterator[tuple]:
    yield (root_name,)
    for entry in filesystem.get_file_info(FileSelector(base, allow_not_found=True)):
        if entry.type == FileType.Directory:
            yield (entry.base_name,)


def _list_files(filesystem: FileSystem, base: str, directory: str) -> Iterator[tuple]:
    entries = filesystem.get_file_info(
        FileSelector(posixpath.join(base, directory), allow_not_found=True)
    )
    files = {entry.base_name: entry for entry in entries if entry.is_file}
    folder = directory
    if directory.startswith(HASHED_NAME_PREFIX) and NAME_FILE in files:
        with filesystem.open_input_file(files.pop(NAME_FILE).path) as file:
            stored_name = file.read().decode(errors="replace")
        folder = stored_name if _to_safe_name(stored_name) == directory else directory
    for name, entry in files.items():
        yield directory, folder, name, entry.size, entry.mtime_ns


def _archive(
    filesystem: FileSystem,
    base: str,
    directory: str,
    name: str,
    size: int,
    modified_ns: int,
    archive_path: str,
) -> Iterator[tuple]:
    def exists(path: str) -> bool:
        return filesystem.get_file_info(path).type != FileType.NotFound

    def move(source: str, target: str) -> None:
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(source, target)

    source, target = (
        posixpath.join(base, directory, relative_path)
        for relative_path in (name, archive_path)
    )
    target_exists = exists(target)
    source_info = filesystem.get_file_info(source)
    if not source_info.is_file or (source_info.size, source_info.mtime_ns) != (
        size,
        modified_ns,
    ):
        return
    if target_exists:
        backup_path = posixpath.join(
            posixpath.dirname(target), REPLACED_FOLDER, posixpath.basename(target)
        )
        candidate_paths = itertools.chain(
            [backup_path], (f"{backup_path}.{number}" for number in itertools.count(2))
        )
        move(target, next(itertools.filterfalse(exists, candidate_paths)))
    move(source, target)
    yield (True,)


def _unpack(
    filesystem: FileSystem, base: str, folder: str, name: str | None, content: bytes
) -> Iterator[tuple]:
    """Write one file. A null `name` represents the folder, so only one task writes its sidecar file."""
    directory = folder and _to_safe_name(folder)

    def write(file_name: str, data: bytes) -> None:
        filesystem.create_dir(posixpath.join(base, directory))
        with filesystem.open_output_stream(
            posixpath.join(base, directory, file_name), None
        ) as file:
            file.write(data)

    if name is not None:
        write(_to_safe_name(name), content)
        yield (True,)
    elif directory != folder:
        write(NAME_FILE, folder.encode())
