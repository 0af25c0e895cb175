"""Publish Silver and both Gold tables atomically, so that readers never see a mix of two refreshes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.summaries import equipment_summary, failure_summary
from millwright.sources.filesystem import list_committed_numbers, mark_committed
from millwright.sources.sinks import is_complete, replace_table

log = logging.getLogger(__name__)

OUTPUTS = ("silver", "gold_equipment", "gold_failure")


@dataclass(frozen=True)
class Releases:
    """Versioned refreshes under one root. Each release is staged, then published with a single commit marker."""

    spark: SparkSession
    root: str

    def published(self) -> list[int]:
        """Return all published release numbers in ascending order."""
        return list_committed_numbers(self.spark, self.root)

    def current(self) -> dict[str, DataFrame]:
        """Return the latest published release's tables by name. Later releases do not affect this snapshot."""
        published = self.published()
        if not published:
            raise FileNotFoundError(f"No release has been published under {self.root}")
        return {
            name: self.spark.read.parquet(f"{self.root}/{published[-1]}/{name}")
            for name in OUTPUTS
        }

    def stage_silver(self, release: int, silver: DataFrame) -> DataFrame:
        """Write Silver without exposing it to readers. This is the first and slowest step of ``publish``."""
        published = self.published()
        if release not in published and release < max(published, default=0):
            raise ValueError(
                f"Releases of {self.root} must ascend from 0, but got {release} after {published[-1:]}"
            )
        return self._store_once(release, "silver", silver)

    def publish(
        self,
        release: int,
        silver: DataFrame,
        validator: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write and commit a release. A retry after an interruption writes only the missing tables.

        ``validator`` receives the staged Silver table and can raise to block the release. The table
        is retained for inspection, so corrected input must use the next release number.
        """
        staged_silver = self.stage_silver(release, silver)
        if validator:
            validator(staged_silver)
        self._store_once(release, "gold_equipment", equipment_summary(staged_silver))
        self._store_once(release, "gold_failure", failure_summary(staged_silver))
        mark_committed(self.spark, self.root, release)
        log.info("Published release %d under %s", release, self.root)

    def _store_once(self, release: int, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{release}/{name}"
        if is_complete(self.spark, path):
            log.info("Keeping %s from an earlier attempt", path)
            return self.spark.read.schema(rows.schema).parquet(path)
        return replace_table(rows, path)
