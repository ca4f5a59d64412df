"""A keyed Parquet table that supports upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.errors import MissingLoadError
from ordermart.operators.columns import union_all
from ordermart.sources import files
from ordermart.sources.parquet import is_complete, write_and_mark_complete

LOADS_PER_SNAPSHOT = 16

_LOAD = "load"
_SNAPSHOT = "snapshot"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by sequentially numbered loads.

    Parquet files are immutable and changed keys are spread across all of them, so updating in place
    would rewrite the whole table on every load. Instead, each load writes only its own rows to
    ``load=<n>``, and these override older rows with the same key at read time. Loads are
    periodically compacted into ``snapshot=<n>``, after which older folders are no longer read.
    Only delete folders listed by ``superseded``; age-based retention is unsafe, and reads fail if
    any other folder is missing.

    A folder becomes visible once marked complete, and retrying a load overwrites its folder, so a
    load can be interrupted at any point and rerun. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        """Configure the table, with ``columns`` mapping column names to types.

        Rows with the same key are deduplicated by highest ``version``, then by latest load.
        """
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = keys
        self.version = version

    def upsert(self, df: DataFrame, load_no: int) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys.

        ``load_no`` is a zero-based sequence number; only the latest load may be retried.
        """
        if len(self._folders(before=load_no)) > LOADS_PER_SNAPSHOT:
            self.compact(before=load_no)
        self._write(df, _LOAD, load_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state ``before`` a given load."""
        folders = [self._folder(kind, number) for kind, number in self._folders(before)]
        if len(folders) <= 1:
            return self._read(*folders)
        dfs = map(self._read, folders)
        combined_df = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(dfs)
        )
        dedup_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self.version), "_age"
        )
        ranked_df = combined_df.withColumn("_rank", F.row_number().over(dedup_window))
        return ranked_df.filter(F.col("_rank") == 1).drop("_age", "_rank")

    def compact(self, before: int | None = None) -> None:
        """Compact existing loads into a snapshot that can be read as plain Parquet."""
        folders = self._folders(before)
        if len(folders) > 1:
            self._write(self.read(before), _SNAPSHOT, folders[-1][1])

    def next_load_no(self) -> int:
        """Return the last complete load number plus one, or 0 for a new table."""
        folders = self._folders()
        return folders[-1][1] + 1 if folders else 0

    def superseded(self) -> list[str]:
        """List the folders that will not be read again, even if the latest load is retried."""
        required = self._folders(before=self.next_load_no() - 1)
        entries = self._newest_first()
        obsolete = entries[entries.index(required[0]) + 1 :] if required else []
        return [self._folder(kind, number) for kind, number in obsolete]

    def _newest_first(self) -> list[tuple[str, int]]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        entries = [
            (kind, int(number))
            for kind, _, number in name_parts
            if kind in (_LOAD, _SNAPSHOT)
        ]
        return sorted(entries, key=lambda entry: (-entry[1], entry[0] == _LOAD))

    def _folders(self, before: int | None = None) -> list[tuple[str, int]]:
        """Return the latest complete snapshot and subsequent complete loads, oldest first."""
        active, start_no = [], 0
        for kind, number in self._newest_first():
            is_in_range = before is None or number < before
            if is_in_range and is_complete(self.spark, self._folder(kind, number)):
                active.insert(0, (kind, number))
                if kind == _SNAPSHOT:
                    start_no = number
                    break
        for expected_no, (_, number) in enumerate(active, start_no):
            if number != expected_no:
                raise MissingLoadError(
                    f"{self._folder(_LOAD, expected_no)} is missing or incomplete"
                )
        return active

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}={number}"

    def _read(self, *folders: str) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        typed_columns = [
            F.col(name).cast(data_type) for name, data_type in self.columns.items()
        ]
        write_and_mark_complete(df.select(*typed_columns), self._folder(kind, number))
