"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path, created if missing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._settings = self._context._jsc.hadoopConfiguration()
        self._path_of = self._hadoop.Path
        self._fs = self._path_of(path).getFileSystem(self._settings)
        self._fs.mkdirs(self._path_of(path))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._fs.exists(self._path_of(f"{self.path}/{name}"))

    def names(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern, in lexicographic order."""
        matches = self._fs.globStatus(self._path_of(f"{self.path}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def last(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last match for a glob pattern, if any."""
        matches = self._fs.globStatus(self._path_of(f"{self.path}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging subpath that readers ignore, and delete it on exit."""
        staging_path = f"{self.path}/_staging-{uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path_of(staging_path), True)

    def publish_folder(self, staging_path: str, name: str) -> bool:
        """Rename a :meth:`staging` directory to ``name``; return False if it already exists."""
        renamed = not self.has(name) and self._rename(
            staging_path, f"{self.path}/{name}"
        )
        # If a concurrent writer has just created the target, Hadoop nests the source inside it.
        nested_path = f"{name}/{staging_path.rpartition('/')[2]}"
        if renamed and not self.has(nested_path):
            return True
        still_staged = (
            self._rename(f"{self.path}/{nested_path}", staging_path)
            if renamed
            else self.has(name)
        )
        if not still_staged:
            raise OSError(f"Cannot rename {staging_path} to {self.path}/{name}.")
        return False

    def publish_file(self, staging_path: str, name: str) -> None:
        """Rename a fully written file to ``name``, overwriting any existing file."""
        rename_enum = self._hadoop.Options.Rename
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        paths = [
            self._fs.makeQualified(self._path_of(p))
            for p in (staging_path, f"{self.path}/{name}")
        ]
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        file_context.rename(*paths, options)

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._path_of(temp_dir))
        self._fs.deleteOnExit(self._path_of(temp_dir))
        return temp_dir

    def _rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path_of(source), self._path_of(target))
