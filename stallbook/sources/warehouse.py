"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones are complete. Instead, every
write goes to a new folder, and a versioned manifest lists the folders that make up each table.
Creating the next manifest commits a transaction; until then readers see the previous version::

    <warehouse>/tables/<table>/load_id=<id>/[<partition>=<value>/]*.parquet
    <warehouse>/versions/0000000042.json
    <warehouse>/attempts/<run>/<table>.json

Nothing is ever deleted, so a reader keeps a consistent snapshot for as long as it runs. A warehouse
supports only one writer at a time.
"""

import dataclasses
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import compress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.files import DENSE_CODEC, Folder
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. The metadata in ``notes`` persists until the table is replaced."""

    types: dict[str, str]
    partition_by: str | None
    folders: list[str]
    notes: dict[str, int]

    @property
    def partitions(self) -> list[str]:
        """Each folder's partition value as a string, or an empty string if unpartitioned."""
        return [
            folder.partition(f"/{self.partition_by}=")[2] for folder in self.folders
        ]


class Snapshot:
    """All tables as of one version. ``batches`` holds the last batch id of each stream."""

    def __init__(self, root: Folder, version: int | None = None):
        self._root = root
        self.spark = root.spark
        name = (
            root.last_match("versions/*.json")
            if version is None
            else _manifest_name(version)
        )
        manifest = json.loads(root.read_text(f"versions/{name}")) if name else {}
        self.version: int = manifest.get("version", 0)
        self.batches: dict[str, int] = manifest.get("batches", {})
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def read(self, table: Table | str) -> DataFrame:
        name = table if isinstance(table, str) else table.name
        if name not in self.tables:
            raise LookupError(f"{self._root.path} has no table {name}")
        return self._read(name, self.tables[name])

    def note(self, table: Table, key: str) -> int | None:
        """Return a metadata value committed with the table, such as its last generated key."""
        return self.tables[table.name].notes.get(key)

    def files(self, name: str) -> DataFrame:
        """Return the ``load``, ``partition`` and ``bytes`` of each of a table's data files."""
        base_path = f"{self._root.path}/tables/{name}"
        paths = [f"{base_path}/{folder}" for folder in self.tables[name].folders]
        path_pattern = r"/load_id=([^/]*)/(?:[^/=]*=([^/]*)/)?[^/]*$"
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup="true"
        ).select(
            F.regexp_extract("path", path_pattern, 1).alias("load"),
            F.regexp_extract("path", path_pattern, 2).alias("partition"),
            F.col("length").alias("bytes"),
        )

    def _read(self, name: str, entry: StoredTable) -> DataFrame:
        table = Table(name, tuple(Field(*column) for column in entry.types.items()))
        if not entry.folders:
            return table.empty(self.spark)
        base_path = f"{self._root.path}/tables/{name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return table.typed(
            reader.parquet(*(f"{base_path}/{folder}" for folder in entry.folders))
        )


class WarehouseTransaction(Snapshot):
    """An uncommitted version. It reads its own writes, which other readers cannot see yet.

    Every write returns the rows it wrote, read back from storage for validation.
    """

    def __init__(self, root: Folder, run_id: str | None):
        super().__init__(root)
        self._run_id = run_id

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        self.tables.setdefault(table.name, _to_stored_table(table, []))

    def drop(self, table: Table) -> None:
        self.tables.pop(table.name, None)

    def add_column(self, table: Table, field: Field) -> None:
        """Add a nullable column without rewriting data files. It is null for existing rows."""
        if field.required:
            raise ValueError(
                f"{field.name} cannot be required: stored rows have no value for it"
            )
        entry = self.tables[table.name]
        if field.name not in entry.types:
            self._amend(table, types=entry.types | {field.name: field.type})

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.tables[table.name] = self._write(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self.replace_partitions(table, df, ())

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Iterable
    ) -> DataFrame:
        """Drop the partitions with the given date or integer values and append ``df``."""
        self.create(table)
        entry = self.tables[table.name]
        if not table.types.items() <= entry.types.items():
            raise ValueError(
                f"{table.name} is stored as {entry.types}, not as ({table.ddl})"
            )
        dropped = {str(value) for value in values}
        retained = list(
            compress(entry.folders, (part not in dropped for part in entry.partitions))
        )
        new_entry = self._write(table, df)
        self._amend(table, folders=retained + new_entry.folders)
        return self._read(table.name, new_entry)

    def set_note(self, table: Table, key: str, value: int) -> None:
        self._amend(table, notes=self.tables[table.name].notes | {key: value})

    def once(self, name: str, load_fn: Callable[[], object]) -> None:
        """Call ``load_fn`` to write the named table, unless this run has already written it.

        To resume a run, retry it with the same run id before any other version is committed.
        """
        if self._run_id is None:
            load_fn()
            return
        attempt_id = sha256(f"{self.version}/{self._run_id}".encode()).hexdigest()
        marker_path = f"attempts/{attempt_id}/{name}.json"
        if self._root.exists(marker_path):
            self.tables[name] = StoredTable(
                **json.loads(self._root.read_text(marker_path))
            )
        else:
            load_fn()
            self._root.create_text(marker_path, json.dumps(asdict(self.tables[name])))

    def _amend(self, table: Table, **updates) -> None:
        self.tables[table.name] = dataclasses.replace(
            self.tables[table.name], **updates
        )

    def _write(self, table: Table, df: DataFrame) -> StoredTable:
        load_name = _new_load_name(self.version + 1)
        location = f"tables/{table.name}/{load_name}"
        table.typed(df).write.parquet(
            f"{self._root.path}/{location}",
            partitionBy=table.partition_by,
            compression=DENSE_CODEC,
        )
        folders = [load_name]
        if table.partition_by:
            folders = [
                f"{load_name}/{partition}" for partition in self._root.names(location)
            ]
        return _to_stored_table(table, folders)


class Warehouse:
    """Versioned tables in ``folder``, which defaults to a temporary scratch location."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")
        self._root = Folder(spark, self.folder)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self._root)

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    def __contains__(self, table: Table) -> bool:
        return table in self.snapshot()

    def stale_folders(self, keep_versions: int = 2) -> list[str]:
        """List the load folders that no retained version references, for retention cleanup.

        Folders written for the next version are excluded because their run may still commit.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest_version = self.snapshot().version
        in_use = {
            (name, folder.partition("/")[0])
            for version in range(
                max(1, latest_version - keep_versions + 1), latest_version + 1
            )
            for name, entry in Snapshot(self._root, version).tables.items()
            for folder in entry.folders
        }
        return [
            f"{self.folder}/tables/{name}/{load_name}"
            for name in self._root.names("tables")
            for load_name in self._root.names(f"tables/{name}")
            if (name, load_name) not in in_use
            and _parse_load_version(load_name) <= latest_version
        ]

    @contextmanager
    def change(self, run_id: str | None = None) -> Iterator[WarehouseTransaction]:
        """Commit all writes in the block as one version, or commit nothing if the block raises.

        Raises ``FileExistsError`` if another writer has committed since the transaction began.
        """
        txn = WarehouseTransaction(self._root, run_id)
        initial_state = dict(txn.tables), dict(txn.batches)
        yield txn
        if (txn.tables, txn.batches) == initial_state:
            return
        version = txn.version + 1
        tables = {name: asdict(entry) for name, entry in txn.tables.items()}
        manifest = {"version": version, "batches": txn.batches, "tables": tables}
        self._root.create_text(
            f"versions/{_manifest_name(version)}", json.dumps(manifest)
        )


def _new_load_name(version: int) -> str:
    return f"load_id=v{version}-{uuid4().hex}"


def _parse_load_version(load_name: str) -> int:
    return int(load_name.removeprefix("load_id=v").partition("-")[0])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _to_stored_table(table: Table, folders: list[str]) -> StoredTable:
    return StoredTable(table.types, table.partition_by, folders, notes={})
