"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
# Fully qualified paths of the directories created by this process. Deletion is restricted to these.
_own_folders: set[str] = set()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Get a Java class by fully qualified name, avoiding the Py4J round trip that `spark._jvm` makes per segment."""
    return JavaClass(name, spark.sparkContext._gateway._gateway_client)


class SharedPath:
    """A path on a file system shared by the whole cluster. Pass `str(path)` to Spark readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = _get_java_class(spark, _PATH_CLASS)(self._location)
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return self._beside(f"{self}/{name}")

    def _beside(self, location: str) -> SharedPath:
        """Return a path for `location` on the same file system."""
        new_path = copy(self)
        new_path._location, new_path._path = location, _get_java_class(
            self._spark, _PATH_CLASS
        )(location)
        return new_path

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return self._beside(
            self._system.makeQualified(self._path).getParent().toString()
        )

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including the scheme."""
        return self._beside(self._system.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of the directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        reader = _get_java_class(
            self._spark, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        converter = _get_java_class(
            self._spark, "org.apache.parquet.format.converter.ParquetMetadataConverter"
        )
        footer = reader.readFooter(
            self._settings, self._path, converter.SKIP_ROW_GROUPS
        )
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. With concurrent writers, one succeeds and the others raise."""
        with self.parent.holding_folder() as staging_dir:
            temp_file = staging_dir / "draft"
            stream = self._system.create(temp_file._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if self._system.getUri().getScheme() == "file":
                # On the local file system, a rename overwrites an existing target, whereas a hard link fails.
                os.link(
                    *(
                        path.absolute()._path.toUri().getPath()
                        for path in (temp_file, self)
                    )
                )
            else:
                temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename to `target`, which must not exist. On HDFS, the existence check is atomic with the rename."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"could not move {self} to {target}")
            )

    def create_folder(self) -> SharedPath:
        """Create the directory, raising `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        _own_folders.add(str(self.absolute()))
        return self

    def is_own(self) -> bool:
        """Return whether this process created the directory or its parent with `create_folder`."""
        qualified_path = str(self.absolute())
        return (
            qualified_path in _own_folders
            or qualified_path.rpartition("/")[0] in _own_folders
        )

    def remove(self) -> None:
        """Recursively delete the directory. Raise `PermissionError` unless `is_own` is true."""
        if not self.is_own():
            raise PermissionError(f"{self} was not made by this process")
        self._system.delete(self._path, True)
        _own_folders.discard(str(self.absolute()))

    def new_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def holding_folder(self) -> Iterator[SharedPath]:
        """Yield a uniquely named staging subdirectory and delete it when the context exits."""
        staging_dir = (self / f"kintrace-holding-{uuid.uuid4().hex}").create_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()
