"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or the directory itself if `name` is omitted."""
        return self._fs.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._at(""))

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise `FileExistsError` if it already exists."""
        temp_path = self._at(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.child(name))
        self._made.add(name)

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within the directory. Raise `FileExistsError` if the target exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(self.child(new_name))

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` if the block succeeds."""
        staging_name = self.new_name("_draft")
        try:
            yield self.child(f"{staging_name}/content")
            self.rename(f"{staging_name}/content", name)
            self._made.add(name)
        finally:
            self.discard_own(keep=self._made - {staging_name})

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and track it for cleanup."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self.child(name)

    def discard_own(self, keep: set[str]) -> None:
        """Delete only the entries created by this instance, except those in `keep`."""
        for name in self._made - keep:
            self._fs.delete(self._at(name), True)
        self._made &= keep

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))
