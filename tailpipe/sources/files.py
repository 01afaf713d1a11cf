"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def read_local(path: str) -> bytes:
    """The content of a small file on the Spark driver's own disk, such as a vocabulary."""
    with open(path, "rb") as file:
        return file.read()


class FileStore:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def make_folder(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Remove a folder that the caller has made in the same run."""
        self._fs(path).delete(self._path(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def touch(self, path: str) -> None:
        """Create an empty marker file; raises if it already exists."""
        out = self._fs(path).create(self._path(path), False)
        out.close()

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def write_bytes(self, path: str, data: bytes) -> None:
        out = self._fs(path).create(self._path(path), False)
        out.write(bytearray(data))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
