"""Parquet-backed summary and state tables that support upserts and deletes by key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.sql import aliased_columns, quoted, struct_of
from millwright.sources.filesystem import list_committed_numbers, mark_committed
from millwright.sources.sinks import replace_table
from millwright.sources.workspace import checkpoint_rows

Transform = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key, where each numbered version stores only the changed rows.

    A version is visible only once committed, so readers never see a partial update, and retries
    are idempotent for jobs that use their run or batch id as the version.
    A full snapshot is written every ``snapshot_every`` versions, which bounds the number of folders
    that a read merges. Null is a valid key. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._stored_schema = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list_committed_numbers(self.spark, f"{self.path}/changes")

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table doesn't exist yet."""
        return max(self.versions(), default=-1) + 1

    def is_committed(self, version: int) -> bool:
        """Return whether a version is committed. A skipped version can't be backfilled and raises ValueError."""
        versions = self.versions()
        if version not in versions and version < max(versions, default=0):
            raise ValueError(
                f"Versions of {self.path} must ascend from 0, but got {version} after {versions[-1:]}"
            )
        return version in versions

    def read(
        self, as_of: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as of version ``as_of``.

        ``narrow`` filters rows before the versions are merged, so a job that needs a few keys does
        not shuffle the rest. If it keeps one version of a key, it must keep all later versions too.
        """
        folders = self._folders_to_merge(as_of)
        rows = self._scan(folders)
        if narrow is not None:
            rows = narrow(rows).select(rows.columns)
        if len(folders) > 1:
            value_struct = struct_of(
                column for column in rows.columns if column not in self.keys
            )
            latest_df = rows.groupBy(self.keys).agg(
                *aliased_columns(latest=f"max_by({value_struct}, version)")
            )
            rows = latest_df.select(*self.keys, "latest.*").select(rows.columns)
        return rows.filter("NOT deleted").drop("version", "deleted")

    def history(self, since: int = 0) -> DataFrame:
        """Return the change log from version ``since`` onward, with each row's ``version`` and ``deleted`` flag."""
        return self._scan(
            [
                f"{self.path}/changes/{version}"
                for version in self.versions()
                if version >= since
            ]
        )

    def commit(self, version: int, changes_df: DataFrame) -> bool:
        """Upsert rows with unique keys; a row with ``deleted`` set to true deletes its key instead.

        Returns False without writing if the version is already committed.
        """
        if self.is_committed(version):
            return False
        self._write(changes_df, "changes", version)
        if len(self._folders_to_merge()) > self.snapshot_every:
            self._write(self.read(), "snapshots", version)
        return True

    def accumulate(
        self,
        version: int,
        totals_df: DataFrame,
        combine: Mapping[str, str],
        finish: Transform | None = None,
    ) -> bool:
        """Merge a batch's per-key aggregates into the stored ones, and commit the affected keys.

        ``combine`` maps each column to the aggregate function that merges it, such as ``sum`` or ``max``.
        ``finish`` adds columns derived from the merged aggregates.
        """
        if self.versions():
            columns = [quoted(column) for column in (*self.keys, *combine)]
            totals_df = checkpoint_rows(totals_df)
            batch_keys_df = totals_df.selectExpr(
                f"{struct_of(self.keys)} AS touched_key"
            )
            join_condition = F.expr(f"{struct_of(self.keys)} = touched_key")
            stored_df = self.read(
                narrow=lambda rows: rows.join(
                    batch_keys_df, join_condition, "left_semi"
                )
            )
            stored_df = stored_df.selectExpr(*columns, "false AS touched")
            agg_exprs = {
                column: f"{agg_func}({quoted(column)})"
                for column, agg_func in combine.items()
            }
            totals_df = (
                stored_df.union(totals_df.selectExpr(*columns, "true AS touched"))
                .groupBy(self.keys)
                .agg(*aliased_columns(agg_exprs, touched="bool_or(touched)"))
                .filter("touched")
                .drop("touched")
            )
        return self.commit(version, finish(totals_df) if finish else totals_df)

    def _folders_to_merge(self, as_of: int | None = None) -> list[str]:
        versions = [
            version for version in self.versions() if as_of is None or version <= as_of
        ]
        snapshots = list_committed_numbers(self.spark, f"{self.path}/snapshots")
        base_version = max(set(snapshots) & set(versions), default=-1)
        change_folders = [
            f"{self.path}/changes/{version}"
            for version in versions
            if version > base_version
        ]
        return (
            change_folders
            if base_version < 0
            else [f"{self.path}/snapshots/{base_version}", *change_folders]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        if self._stored_schema is None:
            self._stored_schema = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._stored_schema).parquet(*folders)

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        defaults = [] if "deleted" in rows.columns else ["false AS deleted"]
        versioned_df = rows.selectExpr("*", *defaults, f"{version}L AS version")
        self._stored_schema = replace_table(
            versioned_df, f"{self.path}/{kind}/{version}"
        ).schema
        mark_committed(self.spark, f"{self.path}/{kind}", version)
