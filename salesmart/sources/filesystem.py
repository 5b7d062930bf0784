"""Directory listings and small control file I/O on any file system Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by path or URI. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The canonical, fully qualified URI of this directory."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def glob(self, pattern: str, only_last: bool = False) -> list[str]:
        """Return the sorted names matching a pattern such as ``log/*.json``, or only the last."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        matches = (
            self._file_system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or []
        )
        if matches and only_last:
            matches = [matches[len(matches) - 1]]
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def new_temporary_child(self, prefix: str) -> str:
        """Return an unused path inside a new subdirectory that is deleted when the JVM exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._locate(name))
        self._file_system.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}/data"

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
