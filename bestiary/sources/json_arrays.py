"""Read and write files containing one JSON array each, the format used by manifests and the landing folder.

Spark's built-in writers cannot write a top-level array or set a file name suffix, which the loader uses
for routing. Tasks therefore write slices of their Arrow buffers directly to the files.

When new files replace existing ones, they are published as a *set*: a ``set=<number>`` folder under a fixed
location. A set is committed with a single rename, after which this module's readers skip the location's older sets.
The older sets are then archived so that other readers skip them too.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bestiary.session import limit_listing_parallelism
from bestiary.sources.folders import (
    REPLACED_DIR,
    Folder,
    OwnedFolder,
    java_paths_to_list,
)
from bestiary.sources.inputs import FILE_STREAM_OPTIONS
from bestiary.sources.scratch import materialize
from bestiary.sources.tables import BatchFolder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON array must be read by a single task, so roll over to a new file at this size.
TARGET_FILE_BYTES = 8 * 2**20

SET_PREFIX = "set="

# SQL expression that extracts the set folder from ``path``, or an empty string if there is none.
FILE_SET_PATH_SQL = f"regexp_extract(path, '^(.*/{SET_PREFIX}[0-9]+)/')"


class PublishedFiles(BatchFolder):
    """A location that exposes only the most recently published file set."""

    PREFIX = SET_PREFIX

    @contextmanager
    def replacing(self) -> Iterator[OwnedFolder]:
        """Yield a hidden staging folder that replaces the previous set if the block succeeds."""
        with self.writing() as pending:
            yield pending
        for old_batch_id in self.batches()[:-1]:
            self.folder.set_aside(f"{self.PREFIX}{old_batch_id}")


def write_json_arrays(
    df: DataFrame,
    folder: OwnedFolder,
    *,
    element: str,
    directory: str,
    ending: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each row's JSON string ``element`` to ``<directory>/part-<n>-<ending>.json``.

    ``element``, ``directory`` and ``ending`` are SQL expressions. Each task writes its own files, so repartition
    by file name first to limit the file count. Partitions are sorted so that task retries write identical files.
    """
    name_expr = f"concat({directory}, '/', url_encode({ending})) AS name"
    elements_df = df.selectExpr(
        name_expr, f"CAST(',' || {element} AS binary) AS element"
    )
    folder.create()
    _run_on_partitions(
        elements_df.sortWithinPartitions("name", "element"),
        folder,
        partial(_write_partition, file_bytes),
    )


def read_whole_files(folder: Folder, ending: str = "") -> DataFrame:
    """Return the ``path`` and ``content`` of current files under ``folder`` whose names end in ``<ending>.json``."""
    files = _load_whole_files(folder.spark.read, folder, ending)
    return _filter_current_files(files, files).selectExpr(
        "path", "CAST(content AS string) AS content"
    )


def read_json_arrays(folder: Folder, schema: str, ending: str = "") -> DataFrame:
    """Parse the files from :func:`read_whole_files` into one typed row per array element."""
    # JSON arrays aren't splittable, and reading a small file whole is much cheaper than reading it line by line.
    elements = F.from_json("content", f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return read_whole_files(folder, ending).select(F.inline(elements))


def stream_file_writes(folder: Folder) -> DataFrame:
    """Stream current and new files under ``folder`` with the schema of the ``landed_files`` table."""
    folder.create()
    # A file may be replaced between being listed and being read.
    reader = folder.spark.readStream.options(
        ignoreMissingFiles=True, **FILE_STREAM_OPTIONS
    )
    return _filter_current_files(
        _load_whole_files(reader, folder), _load_whole_files(folder.spark.read, folder)
    ).selectExpr(
        "unix_micros(modificationTime) AS file_id",
        "path",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
        "try_validate_utf8(CAST(content AS string)) AS content",
    )


def publish_sets(
    locations_df: DataFrame, staging_folder: OwnedFolder, root: Folder
) -> None:
    """Publish each ``location`` under ``staging_folder`` as the latest set of the same location under ``root``."""
    _run_on_partitions(
        locations_df.select("location"),
        root,
        partial(_publish_sets, _task_uri(staging_folder)),
    )


def archive_files(names_df: DataFrame, folder: Folder) -> None:
    """Archive any remaining files under ``folder`` that match a row's ``directory`` and ``ending``."""
    _run_on_partitions(
        names_df.selectExpr("directory", "url_encode(ending) AS ending"),
        folder,
        _archive_partition_files,
    )


def _load_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder, ending: str = ""
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=f"*{ending}.json")
    with limit_listing_parallelism(folder.spark):
        return reader.load(folder.path, "binaryFile", schema)


def _filter_current_files(files: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Exclude files whose set is superseded in ``listing_df``. An interrupted publish can leave these behind."""
    if not any(
        f"/{SET_PREFIX}" in path
        for path in java_paths_to_list(
            listing_df.sparkSession, listing_df._jdf.inputFiles()
        )
    ):
        return files
    sets_df = (
        listing_df.selectExpr(f"{FILE_SET_PATH_SQL} AS folder")
        .filter("folder <> ''")
        .distinct()
    )
    newest_first = Window.partitionBy(
        F.regexp_replace("folder", "[0-9]+$", "")
    ).orderBy(F.substring_index("folder", "=", -1).cast("bigint").desc())
    superseded_df = materialize(
        sets_df.withColumn("age", F.row_number().over(newest_first)).filter("age > 1")
    )
    return files.join(
        superseded_df, F.expr(f"{FILE_SET_PATH_SQL} = folder"), "left_anti"
    )


def _task_uri(folder: Folder) -> str:
    return re.sub("^s3[an]:", "s3:", folder.uri)


def _run_on_partitions(
    df: DataFrame,
    folder: Folder,
    action: Callable[[pyarrow.fs.FileSystem, str, Iterable], None],
) -> None:
    """Call ``action`` per partition with the file system and path of ``folder`` and the partition's Arrow batches."""
    uri = _task_uri(folder)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(*pyarrow.fs.FileSystem.from_uri(uri), batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _write_partition(
    file_bytes: int, files: pyarrow.fs.FileSystem, root: str, batches: Iterable
) -> None:
    """Write one sorted partition, staging each file under a hidden temporary name before renaming it."""
    partition_id = TaskContext.get().partitionId()
    for file_index, (name, slices) in enumerate(_split_into_files(batches, file_bytes)):
        directory, _, ending = f"{root}/{name}".rpartition("/")
        files.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        with files.open_output_stream(temp_path) as out:
            out.write(b"".join([b"[", slices[0][1:], *slices[1:], b"]"]))
        files.move(
            temp_path,
            f"{directory}/part-{partition_id:05d}-{file_index:03d}-{ending}.json",
        )


def _split_into_files(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[str, list[pa.Buffer]]]:
    """Yield each output file's name and buffer slices, which hold contiguous, comma-prefixed elements."""
    name, slices, size = None, [], 0
    for batch in batches:
        elements = batch["element"].cast(pa.large_binary())
        runs = pc.run_end_encode(batch["name"])
        _, offsets, data = elements.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(batch) + 1, elements.offset * 8)
        start = 0
        for run_name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            while start < end:
                if slices and (run_name != name or size >= file_bytes):
                    yield name, slices
                    slices, size = [], 0
                stop = min(
                    end, np.searchsorted(offsets, offsets[start] + file_bytes - size)
                )
                slices.append(data[offsets[start] : offsets[stop]])
                name = run_name
                size = size + slices[-1].size
                start = stop
    if slices:
        yield name, slices


def _publish_sets(
    prepared_uri: str, files: pyarrow.fs.FileSystem, root: str, batches: Iterable
) -> None:
    _, staging_path = pyarrow.fs.FileSystem.from_uri(prepared_uri)
    for batch in batches:
        for location in batch["location"].to_pylist():
            source = f"{staging_path}/{location}"
            target = f"{root}/{location}"
            set_names = _list_matching_names(files, target, f"{SET_PREFIX}[0-9]+")
            set_ids = sorted(int(name.removeprefix(SET_PREFIX)) for name in set_names)
            # An earlier attempt of this task may have moved the new set already.
            if files.get_file_info(source).type != pyarrow.fs.FileType.NotFound:
                set_ids.append(max(set_ids, default=0) + 1)
                files.create_dir(target)
                files.move(source, f"{target}/{SET_PREFIX}{set_ids[-1]}")
            _archive_entries(
                files, target, [f"{SET_PREFIX}{set_id}" for set_id in set_ids[:-1]]
            )


def _archive_partition_files(
    files: pyarrow.fs.FileSystem, root: str, batches: Iterable
) -> None:
    for batch in batches:
        for row in batch.to_pylist():
            directory = f"{root}/{row['directory']}"
            _archive_entries(
                files,
                directory,
                _list_matching_names(
                    files, directory, rf"part-\d+-\d+-{re.escape(row['ending'])}\.json"
                ),
            )


def _list_matching_names(
    files: pyarrow.fs.FileSystem, directory: str, pattern: str
) -> list[str]:
    entries = files.get_file_info(
        pyarrow.fs.FileSelector(directory, allow_not_found=True)
    )
    return [
        entry.base_name for entry in entries if re.fullmatch(pattern, entry.base_name)
    ]


def _archive_entries(
    files: pyarrow.fs.FileSystem, directory: str, names: list[str]
) -> None:
    for name in names:
        files.create_dir(f"{directory}/{REPLACED_DIR}")
        files.move(f"{directory}/{name}", f"{directory}/{REPLACED_DIR}/{name}")
