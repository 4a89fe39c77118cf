"""Lightweight file operations on any Hadoop-compatible file system. Not used to read or write table data."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self.filesystem = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        return self.filesystem.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.path)

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.path)

    def has_entries(self) -> bool:
        return self.filesystem.listStatusIterator(self.path).hasNext()

    def names(self) -> list[str]:
        """Return the sorted directory entry names, excluding the hidden entries that Spark also ignores."""
        entries = (
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self.filesystem.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.filesystem.create(self.path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        """Copy a file. Local copies omit the checksum file, which would cause reads to fail after a manual edit."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        hadoop_conf = self.filesystem.getConf()
        is_local = target.absolute().startswith("file:")
        target_fs = (
            hadoop_fs.FileSystem.getLocal(hadoop_conf).getRaw()
            if is_local
            else target.filesystem
        )
        hadoop_fs.FileUtil.copy(
            self.filesystem, self.path, target_fs, target.path, False, hadoop_conf
        )

    def move_to(self, target: "Location") -> None:
        if not self.filesystem.rename(self.path, target.path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
