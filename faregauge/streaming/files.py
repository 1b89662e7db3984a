"""Small file-system steps on the cluster's file system (HDFS, S3, local).

Stored layers publish a finished directory by creating a marker file, which
is atomic on every Hadoop file system, so readers never see half a write.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def table_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """What a file stream must watch to read the table at ``path``: (folder, file name filter).

    A table stored as a folder of part files is watched itself; for a single
    file its parent is watched, and only files of its name are read.
    """
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return path.rsplit("/", 1)[0], path.rsplit("/", 1)[1]


def entries(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change of a file, or of everything directly in a folder, by name; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    # One call for the whole list; a folder can hold many thousand files.
    text = spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(p))
    found = re.findall(r"path=(.*?); isDirectory=\w+;(?: length=(\d+);)?.*?modification_time=(\d+)", text)
    return {name.rsplit("/", 1)[-1]: f"{size}-{changed}" for name, size, changed in found}


def state_of(spark: SparkSession, path: str) -> str:
    """A text that changes with the names, sizes and times of change of a table's files; empty when it is missing."""
    found = entries(spark, path)
    if not found:
        return ""
    fs, p = _fs(spark, path)
    inner = fs.getContentSummary(p)  # also covers folders below
    return hashlib.sha1(repr((sorted(found.items()), inner.getLength(), inner.getFileCount())).encode()).hexdigest()


def delete(spark: SparkSession, path: str) -> None:
    """Removes a folder; only for folders that the caller has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file (replacing one that exists)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def finished_batches(spark: SparkSession, folder: str, prefix: str = "batch_id=") -> list[int]:
    """Ids of the ``<prefix>N`` folders below ``folder`` whose write has finished.

    Micro-batches run one after another, so only the highest id can still be
    being written (or be a replay in progress); only it is checked for its
    success marker, which keeps this to one listing and one lookup.
    """
    ids = numbered(child_names(spark, folder), prefix)
    if ids and not exists(spark, f"{folder}/{prefix}{ids[-1]}/_SUCCESS"):
        ids = ids[:-1]
    return ids


def numbered(names: list[str], prefix: str) -> list[int]:
    """The N of every ``<prefix>N`` name, sorted."""
    out = []
    for n in names:
        if n.startswith(prefix) and n[len(prefix):].isdigit():
            out.append(int(n[len(prefix):]))
    return sorted(out)


class Manifest:
    """Versions of one small JSON document under ``root``; the highest is current.

    A version is written to a file of its own and then renamed into place.  Readers see the old document
    or the new one, never a part, and of two writers that started from the same version, the second fails.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        """The current version, or -1."""
        versions = numbered([n.removesuffix(".json") for n in child_names(self.spark, self.root)], "v=")
        return versions[-1] if versions else -1

    def read(self) -> tuple[int, dict]:
        """The current version and its document, which is empty at first."""
        version = self.version()
        if version < 0:
            return version, {}
        fs, p = _fs(self.spark, f"{self.root}/v={version}.json")
        stream = fs.open(p)
        try:
            return version, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, after: int, document: dict) -> None:
        """Makes ``document`` the version that follows ``after``."""
        fs, draft = _fs(self.spark, f"{self.root}/draft-{uuid.uuid4().hex}")
        _, place = _fs(self.spark, f"{self.root}/v={after + 1}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(document).encode()))
        stream.close()
        if fs.exists(place) or not fs.rename(draft, place):
            fs.delete(draft, False)
            raise RuntimeError(f"another writer has published version {after + 1} under {self.root}; start again from it")
