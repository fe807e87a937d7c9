"""Hadoop file system operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

MAX_HEADER_LENGTH = 1 << 14


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._new_path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._handle, name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._system.isFile(self._handle)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding hidden and marker files."""
        if not self._system.isDirectory(self._handle):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def read_text(self, name: str, max_bytes: int = 2**31 - 1) -> str:
        """Read up to ``max_bytes`` of text, decompressing the file if it has a codec extension such as ``.gz``."""
        path = self._new_path(self._handle, name)
        stream = self._system.open(path)
        try:
            if not name.endswith((".json", ".csv")):
                codec_factory = getattr(
                    self.spark._jvm,
                    "org.apache.hadoop.io.compress.CompressionCodecFactory",
                )
                codec = codec_factory(self._system.getConf()).getCodec(path)
                stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(max_bytes)).decode(errors="replace")
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._handle, f"_draft-{uuid4().hex}")
        target_path = self._new_path(self._handle, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``. This is the only folder type that is ever deleted.

    It is deleted when ``remove`` is called, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/stakesignal-{uuid4().hex}")
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def remove_entry(self, name: str) -> None:
        self._system.delete(self._new_path(self._handle, name), True)

    def remove(self) -> None:
        self._system.delete(self._handle, True)
        self._system.cancelDeleteOnExit(self._handle)


def read_header_line(spark: SparkSession, path: str) -> str:
    """Read the header line of a text file, including its line terminator."""
    parent, _, name = path.rpartition("/")
    folder = Folder(spark, parent or ".")
    if not folder.holds(name):
        raise FileNotFoundError(f"{path} is absent")
    return "".join(folder.read_text(name, MAX_HEADER_LENGTH).partition("\n")[:2])
