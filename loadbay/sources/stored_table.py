"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes a folder before writing, so a failed run loses the table, and a job cannot read the
table it overwrites. A stored table instead writes each result to a new folder, then commits it by adding a small
manifest that lists the folders of the new version:

    orders/data/<random name>/*.parquet
    orders/versions/00000002.json       {"folders": [...], "marks": {"last_run": "..."}}

The manifest's `marks` hold job progress metadata, so progress and data are always committed together.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, when
from pyspark.sql.types import StructType

from loadbay.operators.merge import find_missing_rows
from loadbay.sources.buckets import Buckets
from loadbay.sources.filesystem import Location
from loadbay.sources.writing import (
    rebalance_for_write,
    part_of,
    write_measured,
    list_partition_folders,
)


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has committed a new version since this job opened the table."""


@dataclass(frozen=True)
class Draft:
    """An uncommitted write, invisible to readers until a manifest lists its folders."""

    folders: list[str]
    n_rows: int
    measures: Mapping[str, Any]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


class StoredTable:
    """A table snapshot at the version that was opened or last committed through this instance.

    A table that does not exist yet is empty, at version 0. If `buckets` is set, writes use that layout, and reads
    use it when the stored data matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        data_format: str = "parquet",
        *,
        buckets: Buckets | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = Location(spark, path).qualified()
        self.schema = schema
        self.data_format = data_format
        self.buckets = buckets
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self.folders: list[str] = [
            self._absolute(folder) for folder in manifest.get("folders", [])
        ]
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def reopened(self) -> StoredTable:
        """Return a new instance of this table at its latest version."""
        return StoredTable(
            self.spark, self.path, self.schema, self.data_format, buckets=self.buckets
        )

    def companion(self, name: str, schema: StructType) -> StoredTable:
        """Open a table nested under this table's path, for the writing job's auxiliary data."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, self.data_format)

    def read(
        self, folders: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the table, or only the given folders. Pass `schema` to include a job's internal columns."""
        folders = self.folders if folders is None else folders
        schema = schema or self.schema
        if not folders:
            return empty_dataframe(self.spark, schema)
        if (
            self.buckets
            and len(folders) == 1
            and folders[0].endswith(self.buckets.label)
        ):
            return self.buckets.read(self.spark, folders[0], schema)
        return self.spark.read.load(
            list(folders), self.data_format, schema, mode="FAILFAST"
        )

    def folders_holding(self, partitions: Sequence[Any]) -> list[str]:
        """Return the folders that may contain rows of the given partitions, including unpartitioned folders."""
        partition_values = {None, *map(str, partitions)} if partitions else set()
        return [
            folder for folder in self.folders if part_of(folder) in partition_values
        ]

    def draft(
        self, df: DataFrame, *, part: Column | None = None, **measures: Column
    ) -> Draft:
        """Write `df` without committing it, partitioned by `part` if given."""
        buckets = self.buckets if part is None else None
        folder = self._new_folder() + (buckets.label if buckets else "")
        metrics = write_measured(
            df,
            folder,
            measures,
            part=part,
            buckets=buckets,
            data_format=self.data_format,
        )
        folders = (
            [folder]
            if part is None
            else list(list_partition_folders(Location(self.spark, folder)).values())
        )
        return Draft(folders if metrics["n_rows"] else [], metrics["n_rows"], metrics)

    def draft_split(
        self,
        df: DataFrame,
        condition: Column,
        other_table: StoredTable,
        **measures: Column,
    ) -> tuple[Draft, Draft]:
        """Write two drafts in one pass, routing rows matching `condition` to `other_table` and the rest to this one."""
        destination = when(condition, "diverted").otherwise("kept")
        draft = self.draft(
            df, part=destination, n_diverted=count_if(condition), **measures
        )
        retained = [folder for folder in draft.folders if part_of(folder) == "kept"]
        diverted = [
            other_table._take_over(folder)
            for folder in draft.folders
            if folder not in retained
        ]
        n_diverted = draft.measures["n_diverted"]
        return Draft(retained, draft.n_rows - n_diverted, draft.measures), Draft(
            diverted, n_diverted, draft.measures
        )

    def publish(self, folders: Sequence[str], **marks: Any) -> None:
        """Atomically commit `folders` as the table's full contents. Existing marks are kept unless overridden."""
        marks = {**self.marks, **marks}
        manifest = {
            "folders": [self._relative(folder) for folder in folders],
            "marks": marks,
        }
        try:
            self._version_file(self.version + 1).create(
                json.dumps(manifest, indent=1).encode()
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.path} has moved past version {self.version}"
            ) from error
        self.version, self.folders, self.marks = self.version + 1, list(folders), marks

    def replace(self, df: DataFrame, **marks: Any) -> Draft:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        draft = self.draft(df)
        self.publish(draft.folders, **marks)
        return draft

    def append(self, df: DataFrame, **marks: Any) -> Draft:
        """Append `df` without rewriting existing data."""
        draft = self.draft(df)
        self.publish(self.folders + draft.folders, **marks)
        return draft

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> Draft:
        """Append only rows whose key is not already in the table, making the call idempotent."""
        return self.append(df.join(self.read(), list(keys), "left_anti"))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], part: Column, **marks: Any
    ) -> Draft:
        """Upsert `df` by `keys` and return the draft of the incoming rows.

        The partition expression `part` must be derived from the key (e.g. its month) and be the same for every upsert
        into a table. Only partitions with incoming rows are read and rewritten.
        """
        draft = self.draft(rebalance_for_write(df, part), part=part)
        affected_folders = self.folders_holding(
            [part_of(folder) for folder in draft.folders]
        )
        retained_df = find_missing_rows(
            self.read(affected_folders, df.schema), self.read(draft.folders), keys
        )
        self.revise(affected_folders, retained_df, draft, part, **marks)
        return draft

    def revise(
        self,
        folders: Sequence[str],
        retained_df: DataFrame,
        draft: Draft,
        part: Column,
        **marks: Any,
    ) -> None:
        """Commit `draft` and replace `folders` with `retained_df`, leaving all other folders unchanged.

        Rows read from partition folders are already grouped by partition, so they are written without a shuffle.
        """
        if None in map(part_of, folders):
            retained_df = rebalance_for_write(retained_df, part)
        rewritten = self.draft(retained_df, part=part).folders if folders else []
        self.publish(
            [folder for folder in self.folders if folder not in folders]
            + draft.folders
            + rewritten,
            **marks,
        )

    def recent_folders(self) -> list[str]:
        """Return the folders appended since the last `merge_recent` compaction."""
        return [
            folder
            for folder in self.folders
            if self._relative(folder) not in self.marks.get("tiers", {})
        ]

    def merge_recent(self, fan_in: int, **marks: Any) -> None:
        """Run tiered compaction: merge recent folders into one, and `fan_in` folders of a tier into one of the next.

        After n appends the table has O(log n) folders, and each row has been rewritten O(log n) times.
        """
        to_compact, tier = self.recent_folders(), 1
        if not to_compact:
            return
        compacted = [folder for folder in self.folders if folder not in to_compact]
        tiers = {
            folder: self.marks["tiers"][self._relative(folder)] for folder in compacted
        }
        while (
            len(
                same_tier := [
                    folder for folder, tier_no in tiers.items() if tier_no == tier
                ]
            )
            >= fan_in - 1
        ):
            to_compact, tier = to_compact + same_tier, tier + 1
        tiers = {
            folder: tier_no
            for folder, tier_no in tiers.items()
            if folder not in to_compact
        }
        tiers |= dict.fromkeys(
            self.draft(self.read(to_compact).hint("rebalance")).folders, tier
        )
        self.publish(
            list(tiers),
            tiers={
                self._relative(folder): tier_no for folder, tier_no in tiers.items()
            },
            **marks,
        )

    def with_fewer_folders(
        self, folders: Sequence[str], part: Column, limit: int
    ) -> list[str]:
        """Compact each partition with more than `limit` folders into one, and return the updated folder list."""
        folder_counts = Counter(map(part_of, folders))
        to_compact = [
            folder for folder in folders if folder_counts[part_of(folder)] > limit
        ]
        compacted = (
            self.draft(
                rebalance_for_write(self.read(to_compact), part), part=part
            ).folders
            if to_compact
            else []
        )
        return [folder for folder in folders if folder not in to_compact] + compacted

    def start_from(self, *paths: str) -> StoredTable:
        """Initialize a new table from existing files, which are never copied or modified."""
        if self.version == 0:
            self.publish([Location(self.spark, path).qualified() for path in paths])
        return self

    def unused_folders(self) -> list[str]:
        """Return data folders used only by earlier versions or failed runs. Cleanup is left to the table's owner."""
        in_use = {
            folder if part_of(folder) is None else folder.rpartition("/")[0]
            for folder in self.folders
        }
        folders = [
            f"{self.path}/data/{name}"
            for name in Location(self.spark, f"{self.path}/data").names()
        ]
        return [folder for folder in folders if folder not in in_use]

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def _take_over(self, source_folder: str) -> str:
        folder = self._new_folder()
        Location(self.spark, source_folder).move_to(folder)
        return folder

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.path}/")

    def _absolute(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _newest_version(self) -> int:
        latest_manifest = Location(self.spark, f"{self.path}/versions").last_name(
            "*.json"
        )
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version:08d}.json")
