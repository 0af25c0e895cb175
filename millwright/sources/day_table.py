"""Large Parquet tables, partitioned by day and updated a few partitions at a time."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.sources.filesystem import (
    list_committed_numbers,
    list_entry_names,
    mark_committed,
    read_marker,
    write_marker,
)
from millwright.sources.sinks import write_table

Day = date | None

# Manifest mapping each partition folder name to its (load id, compaction level) pairs, oldest first.
Parts = dict[str, list[tuple[int, int]]]

# Spark's partition name for null values.
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayTable:
    """A table of numbered loads, each partitioned by a date column. Rows with no date go to the null partition.

    Each load writes its rows once to a new folder, with a manifest of the loads that make up each partition.
    A load is visible only once committed, so readers never see partial writes and an interruption loses no data.
    Writes are rebalanced by day: a small partition gets one file, and a very large one is split across many tasks.

    With ``fold_every``, a load compacts a partition's newest folders whenever that many accumulate at one level.
    This tiered compaction keeps both the folder count per partition and the rewrites per row logarithmic.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    day: str = "reading_day"
    fold_every: int | None = None

    def next_load(self) -> int:
        """Return the next load id, or 0 if the table doesn't exist yet."""
        return max(list_committed_numbers(self.spark, self.path), default=-1) + 1

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partitions are listed and scanned."""
        parts = self._parts()
        selected_folders = (
            parts if days is None else parts.keys() & map(self._folder, days)
        )
        return self._scan({folder: parts[folder] for folder in selected_folders})

    def read_from(self, first: date) -> DataFrame:
        """Read the partitions dated ``first`` or later."""
        start = self._folder(first)
        end = self._folder(None)
        return self._scan(
            {
                folder: parts
                for folder, parts in self._parts().items()
                if start <= folder < end
            }
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan(
            {folder: [(load_id, 0)] for folder in self._folders_of(load_id)}
        )

    def days_of(self, rows: DataFrame) -> set[Day]:
        """Collect the distinct days in ``rows``. The result size is bounded by the date range."""
        return {row[0] for row in rows.select(self.day).distinct().collect()}

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._commit(self.next_load(), rows, {}, {})
        return self.read()

    def add_load(self, rows: DataFrame, load_id: int) -> None:
        """Append rows to their partitions. Load ids must increase, and an already committed load is skipped."""
        if load_id < self.next_load():
            return
        retained = self._parts()
        to_compact = {}
        levels = {}
        for folder, parts in retained.items():
            level = 0
            while (
                self.fold_every
                and sum(part_level == level for _, part_level in parts) + 1
                >= self.fold_every
            ):
                level += 1
            to_compact[folder] = [part for part in parts if part[1] < level]
            retained[folder], levels[folder] = [
                part for part in parts if part[1] >= level
            ], level
        self._commit(
            load_id,
            (
                rows.unionByName(self._scan(to_compact))
                if any(to_compact.values())
                else rows
            ),
            retained,
            levels,
        )

    def restate(
        self,
        days: Collection[Day],
        transform: Callable[[DataFrame], DataFrame],
        load_id: int = 0,
    ) -> None:
        """Overwrite the given days with ``transform`` applied to their rows, using an id of at least ``load_id``."""
        replaced_folders = set(map(self._folder, days))
        retained = {
            folder: parts
            for folder, parts in self._parts().items()
            if folder not in replaced_folders
        }
        self._commit(
            max(load_id, self.next_load()), transform(self.read(days)), retained, {}
        )

    def _commit(
        self, load_id: int, rows: DataFrame, parts: Parts, levels: dict[str, int]
    ) -> None:
        write_table(rows, self._load_path(load_id), [self.day])
        for folder in self._folders_of(load_id):
            parts.setdefault(folder, []).append((load_id, levels.get(folder, 0)))
        write_marker(
            self.spark,
            f"{self._load_path(load_id)}/_days.json",
            json.dumps(parts, sort_keys=True),
        )
        mark_committed(self.spark, self.path, load_id)

    def _parts(self) -> Parts:
        latest_id = self.next_load() - 1
        return (
            json.loads(
                read_marker(self.spark, f"{self._load_path(latest_id)}/_days.json")
            )
            if latest_id >= 0
            else {}
        )

    def _scan(self, parts: Parts) -> DataFrame:
        paths = sorted(
            f"{self._load_path(load_id)}/{folder}"
            for folder, loads in parts.items()
            for load_id, _ in loads
        )
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("load_id")
        )

    def _folder(self, day: Day) -> str:
        return f"{self.day}={day or _NULL_DAY}"

    def _folders_of(self, load_id: int) -> set[str]:
        return list_entry_names(
            self.spark, self._load_path(load_id), f"{self.day}=[^/,]+?"
        )

    def _load_path(self, load_id: int) -> str:
        return f"{self.path}/load_id={load_id}"
