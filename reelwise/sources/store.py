"""A store of tables that are published together atomically as numbered versions.

    data/<table>/<part>/         immutable data files written by Spark
    versions/<number>.json       manifest listing each table's parts in that version
    checkpoints/<stream>/        checkpoints of the streams that publish to this store

A version is committed by writing its manifest last. A job that stops before the commit leaves
orphaned parts, and readers continue to see the previous version. A store supports only one
writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from reelwise.runtime import create_local_table
from reelwise.scratch import new_scratch_path
from reelwise.sources.filesystem import create_file, last_glob_match, read_file

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table and its merge semantics.

    Rows are cast to the declared `schema`; if omitted, the written DataFrame's schema is used.

    Writes are incremental, and parts are merged on read. With a `key`, rows are upserted: new rows
    replace all earlier rows with the same key. With `merge`, that function combines the base part
    with the rows added since. With neither, rows are appended. A table is compacted into one part
    when it exceeds `max_parts`. If `compression` is omitted, the format's default codec is used.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    format: str = "parquet"
    max_parts: int = 32
    compression: str | None = None


def merge_by_aggregation(
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[..., DataFrame]:
    """Build a `merge` function that aggregates the union of the base and added rows."""
    return lambda base, added: aggregate(base.unionByName(added))


class Version:
    """A snapshot of a store's tables and their accompanying metadata (`notes`)."""

    def __init__(self, store: "Store", number: int, tables: dict, notes: dict):
        self.store = store
        self.number = number
        self.notes = notes
        self._tables = tables

    def has(self, table: Table) -> bool:
        """Return whether this version contains the table."""
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the directories of a table's parts, oldest first."""
        if not self.has(table):
            raise LookupError(
                f"No table '{table.name}' is published in {self.store.root}"
            )
        return [self._folder(table, part) for part in self._tables[table.name]["parts"]]

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read a table. With `missing_ok`, a missing table with a declared schema is empty."""
        if missing_ok and table.schema and not self.has(table):
            return create_local_table(self.store.spark, [], table.schema)
        paths = self.folders(table)
        if len(paths) > 1 and table.key:
            return self._newest_per_key(table, paths)
        if len(paths) > 1 and table.merge:
            return table.merge(
                self._load(table, paths[:1]), self._load(table, paths[1:])
            )
        return self._load(table, paths)

    def _folder(self, table: Table, part: str) -> str:
        return f"{self.store.root}/data/{table.name}/{part}"

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.store.spark.read
        return reader.load(paths, table.format, self._schema(table), mode="FAILFAST")

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._tables[table.name]["schema"])

    def _newest_per_key(self, table: Table, paths: list[str]) -> DataFrame:
        base, *deltas = (self._load(table, [path]) for path in paths)
        indexed_deltas = (
            delta.withColumn("_part", lit(i)) for i, delta in enumerate(deltas)
        )
        updates = reduce(DataFrame.unionByName, indexed_deltas)
        recency_rank = rank().over(
            Window.partitionBy(*table.key).orderBy(desc("_part"))
        )
        latest = (
            updates.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(base.columns)
        )
        return latest.unionByName(base.join(updates, list(table.key), "left_anti"))


class DraftVersion(Version):
    """An uncommitted version, initialized with the previous version's tables and notes."""

    def __init__(self, previous: Version):
        tables = dict(previous._tables)
        notes = dict(previous.notes)
        super().__init__(previous.store, previous.number + 1, tables, notes)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows, read back from storage."""
        return self._write_part(table, df, after=[])

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Add rows to a table and return those rows, read back from storage.

        If the table has a `merge` function, the rows within `df` must already be merged.
        """
        parts = self._tables[table.name]["parts"] if self.has(table) else []
        added = self._write_part(table, df, after=parts)
        if len(parts) >= table.max_parts:
            self.write(table, self.read(table))
        return added

    def _write_part(self, table: Table, df: DataFrame, after: list[str]) -> DataFrame:
        if after:
            schema = self._schema(table)
        else:
            schema = (
                StructType.fromDDL(table.schema)
                if table.schema
                else df.schema.toNullable()
            )
        if missing := [name for name in schema.names if name not in df.columns]:
            raise ValueError(f"Rows for '{table.name}' lack the columns {missing}")
        part = f"{self.number}-{uuid.uuid4().hex}"
        path = self._folder(table, part)
        options = {"compression": table.compression} if table.compression else {}
        df.to(schema).write.save(path, table.format, ignoreNullFields=False, **options)
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "parts": [*after, part],
        }
        return self._load(table, [path])

    def manifest(self) -> str:
        """Serialize this version's manifest to JSON."""
        return json.dumps(
            {"number": self.number, "tables": self._tables, "notes": self.notes}
        )


class Store:
    """A versioned store at `root`; without one, a new store under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "store")

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        location = last_glob_match(self.spark, f"{self.root}/versions/*.json")
        return self._open(location) if location else Version(self, 0, {}, {})

    def version(self, number: int) -> Version:
        """Load a version by number, for comparison or serving."""
        return self._open(self._manifest_path(number))

    @contextmanager
    def publish(self, latest: Version | None = None) -> Iterator[DraftVersion]:
        """Yield a draft of the next version and commit it only if the block succeeds.

        A caller that has just loaded the `latest` version can pass it to skip a directory listing.
        """
        draft = DraftVersion(latest or self.latest())
        yield draft
        create_file(self.spark, self._manifest_path(draft.number), draft.manifest())
        _log.info("Published version %d of %s", draft.number, self.root)

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def _open(self, location: str) -> Version:
        return Version(self, **json.loads(read_file(self.spark, location)))
