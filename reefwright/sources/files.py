"""Directory operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """Thin wrapper around the Hadoop FileSystem API for operations that Spark's readers and writers don't cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_path = self._new_path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_entries: set[str] = set()

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._own_entries = f"{self.path}/{name}".rstrip("/"), set()
        child._hadoop_path = self._new_path(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding hidden entries that data readers ignore."""
        return [name for name in self.names() if not name.startswith(_HIDDEN_PREFIXES)]

    def data_files(self) -> list[str]:
        """Recursively list the relative paths of non-hidden files, skipping task attempts under ``_temporary``."""
        files = []
        for status in self._file_system.listStatus(self._hadoop_path):
            name = status.getPath().getName()
            if status.isDirectory() and name != "_temporary":
                files += [f"{name}/{file}" for file in (self / name).data_files()]
            elif not name.startswith(_HIDDEN_PREFIXES):
                files.append(name)
        return files

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target`` idempotently. Does nothing if the source is missing or the target exists."""
        if self.exists() and not target.exists():
            self._file_system.mkdirs(target._hadoop_path.getParent())
            if (
                not self._file_system.rename(self._hadoop_path, target._hadoop_path)
                and not target.exists()
            ):
                raise OSError(f"cannot move {self.path} to {target.path}")

    def add_marker(self, name: str) -> None:
        """Atomically create an empty marker file."""
        if self._file_system.createNewFile((self / name)._hadoop_path):
            self._own_entries.add(name)

    def add_folder(self, name: str) -> "Folder":
        """Create a subdirectory. Raises ``FileExistsError`` if it already exists."""
        subfolder = self / name
        if subfolder.exists():
            raise FileExistsError(subfolder.path)
        subfolder.create()
        self._own_entries.add(name)
        return subfolder

    def remove_own(self, name: str) -> None:
        """Delete a marker or subdirectory created by this instance. Raises ``PermissionError`` for anything else."""
        if name not in self._own_entries:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._file_system.delete((self / name)._hadoop_path, True)
        self._own_entries.remove(name)
