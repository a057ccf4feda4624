"""Tables that are upserted by key, one part at a time.

Rows are dealt into parts by a hash of their key.  An upsert rewrites only the
parts that hold a changed key, into new files, and then stores a new list of each
part's current folder.  Readers take the newest list whose write committed, so
they see the table before the upsert or after it, and a failed upsert leaves
nothing visible.  Files of older versions stay readable.

    <base>/schema      an empty table with the columns
    <base>/v=<number>  the list of parts of each version
    <base>/data/<id>   the files of one write, by part
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import read_latest, write_new_version

#: Column that holds a row's part while it is written.
PART = "_part"


def part_of(keys: list[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


class KeyedTable:
    """A table at ``base``, split by the key columns.

    ``parts`` is fixed when the table is created.  Choose it so that one part is
    worth rewriting for a single change, some hundred megabytes.  One writer at a
    time may change a table.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @classmethod
    def create(cls, rows: DataFrame, base: str, keys: list[str], parts: int = 16) -> "KeyedTable":
        """Store ``rows`` as a new table; there may be none."""
        table = cls(rows.sparkSession, base)
        rows.limit(0).write.parquet(f"{table.base}/schema")
        written = table._write(rows, keys, parts)
        empty = [(part, None, keys, parts) for part in range(parts) if part not in written]
        table._commit([(part, folder, keys, parts) for part, folder in written.items()] + empty)
        return table

    def part_folders(self) -> dict[int, str | None]:
        """Each part's current folder, None for a part without rows.  There are as many as parts, however large the table."""
        return {row.part: row.folder for row in self._list()}

    def read(self) -> DataFrame:
        return self._rows(self.part_folders().values())

    def _rows(self, folders: Iterable[str | None]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.base}/schema").schema
        paths = [f"{self.base}/{folder}" for folder in folders if folder]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Replace all rows whose key is among the changes by the changes; return the new table.

        Other rows stay, so deletions at the source never propagate.  Repeated rows
        are kept on either side, NULL equals NULL in a key, and the same upsert
        again gives the same table.
        """
        current = self._list()
        keys, parts = current[0].keys, current[0].parts
        touched = {row.part for row in changes.select(part_of(keys, parts).alias("part")).distinct().collect()}
        folders = {row.part: row.folder for row in current}
        if touched:
            old = self._rows(folders[part] for part in touched).alias("old")
            new, changes = changes.select(*keys).distinct().alias("new"), changes.select(old.columns)
            same = F.lit(True)
            for key in keys:
                same = same & F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
            written = self._write(old.join(new, same, "left_anti").unionByName(changes), keys, parts)
            folders |= {part: written[part] for part in touched}
            self._commit([(part, folder, keys, parts) for part, folder in folders.items()])
        return self._rows(folders.values())

    def _list(self) -> list:
        return read_latest(self.spark, self.base).collect()

    def _commit(self, entries: list[tuple]) -> None:
        listed = self.spark.createDataFrame(entries, "part int, folder string, keys array<string>, parts int")
        write_new_version(listed.coalesce(1), self.base)

    def _write(self, rows: DataFrame, keys: list[str], parts: int) -> dict[int, str]:
        """Write rows to a new folder, one file or a few for each part; large parts are split between tasks."""
        folder = f"data/{uuid.uuid4().hex}"
        (rows.withColumn(PART, part_of(keys, parts)).hint("rebalance", F.col(PART))
         .write.partitionBy(PART).parquet(f"{self.base}/{folder}"))
        fs_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{folder}")
        fs = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(fs_path)]
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in names if name.startswith(f"{PART}=")}
