"""Tables that change by whole versions, with an append-only commit log.

Layout under ``root``::

    _commits/v000001.json   one small record per commit
    v000001-<id>/<part>/    Parquet folders written by version 1 (e.g. table, done)

A version lists, per part, the folders that make it up. A part can be
rewritten whole, or extended with one more folder (a delta) while keeping the
folders of the previous version, so a commit can cost the size of its batch
rather than the size of the table; readers union the folders.

A version becomes visible only when its commit record appears. The record is
written to a temporary name and renamed into place, which the file system does
atomically, so a run that stops before that leaves an unreferenced folder and
no visible change: the next run simply starts from the last committed version.
Nothing is ever deleted or overwritten, which keeps readers of older versions
safe. Commit records are tiny and read through the file-system API, so
publishing a version costs no Spark job beyond writing its data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    parts: dict[str, list[str]]
    note: str

    @staticmethod
    def from_json(text: str) -> "Commit":
        rec = json.loads(text)
        return Commit(rec["version"], rec["path"], dict(rec["parts"]), rec.get("note", ""))


class Append:
    """A commit value that adds ``df`` as one more folder of a part, keeping the previous ones."""

    def __init__(self, df: DataFrame):
        self.df = df


class _FileSystem:
    """The Hadoop file system of a path, for listing, reading and renaming small files."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    def list_names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._path(path))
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

    def publish(self, path: str, text: str) -> None:
        """Write ``text`` to a temporary file, then rename it to ``path``; fails if ``path`` exists."""
        final = self._path(path)
        temp = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(temp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(temp, final):
            raise RuntimeError(f"could not publish {path}: another commit took this version")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        self.fs = _FileSystem(spark, self.root)

    def _names(self) -> list[str]:
        return sorted(n for n in self.fs.list_names(self.log) if n.startswith("v") and n.endswith(".json"))

    def commits(self) -> list[Commit]:
        """All commit records, oldest first (one small file per commit)."""
        return [Commit.from_json(self.fs.read_text(f"{self.log}/{n}")) for n in self._names()]

    def latest(self) -> Commit | None:
        names = self._names()
        return Commit.from_json(self.fs.read_text(f"{self.log}/{names[-1]}")) if names else None

    def folders(self, part: str = "table") -> list[str]:
        head = self.latest()
        return list(head.parts.get(part, [])) if head else []

    def read(self, part: str = "table", schema: str | None = None) -> DataFrame | None:
        """The latest committed rows of ``part`` (the union of its folders);
        an empty frame of ``schema`` (or None) before any."""
        folders = self.folders(part)
        if not folders:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders)

    def commit(self, parts: Mapping[str, "DataFrame | Append"], note: str = "") -> int:
        """Write every part of a new version, then publish it with one commit record.

        A DataFrame replaces the part; an ``Append`` adds a folder to it. Parts
        not named are carried over from the previous version unchanged.
        """
        head = self.latest()
        version = (head.version if head else 0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        layout = {k: list(v) for k, v in (head.parts.items() if head else [])}
        for name, value in parts.items():
            folder = f"{path}/{name}"
            df = value.df if isinstance(value, Append) else value
            df.write.mode("errorifexists").parquet(folder)
            layout[name] = (layout.get(name, []) if isinstance(value, Append) else []) + [folder]
        record = {"version": version, "path": path, "parts": layout, "note": note}
        self.fs.publish(f"{self.log}/v{version:06d}.json", json.dumps(record))
        return version


def staged(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Stage ``df`` at ``location`` once and read it back.

    A rerun after a completed staging write reuses it instead of recomputing;
    a write that did not complete is ignored and redone.
    """
    table = VersionedTable(spark, location)
    if table.latest() is None:
        table.commit({"table": df}, note="staged")
    return table.read("table")
