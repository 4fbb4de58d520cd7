"""A table folder that jobs share and update.

A store keeps every version of a table that a job has written, and a small
numbered commit file names the current ones.  A job writes its new versions
first and then adds the next commit, so readers see all its tables change at once,
and a job that stops half-way changes nothing.  If another job has added
that commit meanwhile, publishing fails instead of undoing its work.

The folder of a store can be given wherever a table folder is expected.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources import sinks

COMMITS = "_commits"


class StoreConflict(RuntimeError):
    """Another job has published since the store was read."""


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; a storage fault raises."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


class TableStore:
    """The tables and exports of the store in ``root``, as of its latest commit when opened.

    ``base`` is a plain table folder that has the tables which the store doesn't hold yet.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark, self.root, self.base = spark, root, base
        fs, commits = _file_system(spark, os.path.join(root, COMMITS))
        found = [f.getPath().getName() for f in fs.listStatus(commits)] if fs.exists(commits) else []
        self.number = max((int(name[:-5]) for name in found if name.endswith(".json")), default=0)
        self.entries: dict[str, dict[str, str]] = {"tables": {}, "exports": {}}
        if self.number:
            path = os.path.join(root, COMMITS, f"{self.number:012d}.json")
            self.entries = json.loads("\n".join(r[0] for r in spark.read.text(path).collect()))

    def path(self, name: str) -> str:
        """Where the current version of a table lies."""
        if name in self.entries["tables"]:
            return os.path.join(self.root, self.entries["tables"][name])
        return sinks.table_path(self.base or self.root, name)

    def exports(self) -> dict[str, str]:
        """Folders of the latest export, by view."""
        return {name: os.path.join(self.root, path) for name, path in self.entries["exports"].items()}

    def new_version(self) -> str:
        """A new folder in the store for what one job writes, relative to its root."""
        return os.path.join("versions", uuid.uuid4().hex)

    def publish(self, tables: dict[str, DataFrame] | None = None, exports: dict[str, str] | None = None) -> None:
        """Write tables, then make them current; ``exports`` are folders inside the store that the job has written."""
        version = self.new_version()
        new = {}
        for name, df in (tables or {}).items():
            sinks.write_table(df, os.path.join(self.root, version), name)
            new[name] = sinks.table_path(version, name)
        entries = {"tables": self.entries["tables"] | new, "exports": exports if exports is not None else self.entries["exports"]}
        fs, path = _file_system(self.spark, os.path.join(self.root, COMMITS, f"{self.number + 1:012d}.json"))
        if fs.exists(path):
            raise StoreConflict(f"{self.root} has changed since it was read")
        _, draft = _file_system(self.spark, os.path.join(self.root, f"{version}.json"))
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(entries).encode()))
        out.close()
        if not fs.mkdirs(path.getParent()) or not fs.rename(draft, path):
            raise StoreConflict(f"{self.root} has changed since it was read")
        self.number, self.entries = self.number + 1, entries


def is_store(spark: SparkSession, folder: str) -> bool:
    return exists(spark, os.path.join(folder, COMMITS))
