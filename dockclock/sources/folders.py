"""Directory listings and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _format_document_name(version: int) -> str:
    return f"{version:012d}.json"


class Folder:
    """A directory on shared storage with no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._last_seen: dict[str, int] = {}

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a relative glob pattern."""
        statuses = self._files.globStatus(self._child(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of this directory, or of one of its entries."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def documents_before(self, subdir: str, version: int) -> list[str]:
        """Return the relative paths of the documents in ``subdir`` older than ``version``."""
        names = self.names(f"{subdir}/*.json")
        return [
            f"{subdir}/{name}"
            for name in names
            if name < _format_document_name(version)
        ]

    def _latest_number(self, subdir: str) -> int:
        """Find the latest version. Versions are contiguous, so list only if the cached one is missing."""

        def version_exists(version: int) -> bool:
            return self._files.exists(
                self._child(f"{subdir}/{_format_document_name(version)}")
            )

        version = self._last_seen.get(subdir, 0)
        if not version_exists(version):
            statuses = self._files.globStatus(self._child(f"{subdir}/*.json"))
            latest_name = (
                statuses[len(statuses) - 1].getPath().getName()
                if statuses
                else _format_document_name(0)
            )
            version = int(latest_name.removesuffix(".json"))
        while version_exists(version + 1):
            version += 1
        self._last_seen[subdir] = version
        return version

    def latest_document(self, subdir: str) -> tuple[int, dict]:
        """Return the version and content of the latest document in ``subdir``, or ``(0, {})``."""
        version = self._latest_number(subdir)
        if not version:
            return 0, {}
        stream = self._files.open(
            self._child(f"{subdir}/{_format_document_name(version)}")
        )
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_document(self, subdir: str, version: int, content: dict) -> None:
        """Atomically write a new document version by renaming a temporary file."""
        temp_path = self._child(f"{subdir}/{uuid.uuid4().hex}.draft")
        final_path = self._child(f"{subdir}/{_format_document_name(version)}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"another writer has already published {final_path.toString()}"
            )
