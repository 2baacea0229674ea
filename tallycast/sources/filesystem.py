"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI, for readers unaware of Hadoop's defaults."""
        qualified_uri = self._file_system().makeQualified(self._hadoop_path()).toUri()
        authority = qualified_uri.getRawAuthority() or ""
        path = quote(qualified_uri.getPath())
        return f"{qualified_uri.getScheme()}://{authority}{path}"

    def create(self) -> "Folder":
        """Create the folder and any missing parents."""
        self._file_system().mkdirs(self._hadoop_path())
        return self

    def create_temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system().deleteOnExit(folder._hadoop_path())
        return folder

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._file_system().exists(self._hadoop_path())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by this process."""
        self._file_system().delete(self._hadoop_path(), True)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        file_system = self._file_system()
        path = self._hadoop_path()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not already exist."""
        file_system = self._file_system()
        if file_system.exists(target._hadoop_path()):
            raise FileExistsError(target.path)
        if not file_system.rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._file_system().open((self / name)._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
