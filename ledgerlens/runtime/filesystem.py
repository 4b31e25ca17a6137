"""Small-file I/O and directory listings on any Hadoop file system: HDFS, object store or local."""

import uuid

from pyspark.sql import SparkSession


def read_first_bytes(
    spark: SparkSession, file_uri: str, max_bytes: int = 2**16
) -> bytes:
    """Read the first ``max_bytes`` of a file, decompressing it if its extension implies a codec."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = _get_hadoop_conf(spark)
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file_uri))
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


class HadoopFolder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(_get_hadoop_conf(spark))
        self.location: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry, for Spark's readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._hadoop_path(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def stamp(self, name: str) -> str:
        """Fingerprint a file or subfolder by size and modification time, for change detection."""
        if not self.exists(name):
            return "absent"
        mtime = self._fs.getFileStatus(self._hadoop_path(name)).getModificationTime()
        return f"{self.size(name)} bytes at {mtime}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode("utf-8"))

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites a file."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path(name)):
            raise OSError(f"Could not create {self.path(name)}")

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))


class SubfolderManager(HadoopFolder):
    """Allocates uniquely named subfolders and deletes only the ones it allocated."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._own: set[str] = set()

    def fresh(self, prefix: str) -> str:
        """Allocate a unique subfolder name starting with ``prefix``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subfolder if this instance allocated it; otherwise do nothing."""
        if name in self._own:
            self._own.remove(name)
            self._fs.delete(self._hadoop_path(name), True)
