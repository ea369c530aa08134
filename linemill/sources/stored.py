"""A versioned Parquet table with atomic, incremental updates."""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linemill.sources import filesystem

# By default, a folder up to this size is cheap enough to rewrite with every merge.
SMALL_FOLDER_BYTES = 1024**3
# A larger folder is compacted once the newer folders add up to this fraction of its size.
REWRITE_SHARE = 0.5
# Number of recent commit markers stored in a version file. Older ones move to marker files.
RECENT_RECEIPTS = 100

# Maps each commit name to the id of its last committed batch.
CommitMarkers = Mapping[str, int]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folder sizes and recent commit markers, oldest first."""

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    receipts: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A single-writer, versioned table stored under ``path``.

    An update writes a new Parquet folder and then commits a small version file that references it,
    so an interrupted job leaves the previous version readable. A DataFrame from ``read`` stays
    valid for ``grace_updates`` more updates. After that, a long-running writer deletes the
    superseded folders that it created; folders from earlier runs are retained.

    ``fold`` reduces existing and incoming rows to the table's rows, e.g. by summing them per key.
    It must give the same result on partially aggregated input. Every file is sorted by the
    ``sort_by`` columns, so that filters on them can skip most pages. A folder larger than
    ``small_bytes`` is compacted only once enough newer changes have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        sort_by: Sequence[str] = (),
        small_bytes: int | None = None,
        grace_updates: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold
        self.sort_by = sort_by
        self.small_bytes = small_bytes
        self.grace_updates = grace_updates
        self._own = filesystem.ScratchFolders(spark, f"{path}/data")
        self._superseded: deque[set[str]] = deque()

    def read(self) -> DataFrame:
        """Read the latest committed version, which is empty before the first update."""
        folders = self.version().folders
        return (
            self.fold(self._scan(folders)) if len(folders) > 1 else self._scan(folders)
        )

    def merge(self, changes: DataFrame, receipts: CommitMarkers | None = None) -> None:
        """Merge ``changes`` into the table, unless ``receipts`` are already committed.

        A small table is fully rewritten. A large table keeps its large folders until enough changes
        have accumulated, and ``read`` merges those changes on read in the meantime. The amortised
        cost of a merge is therefore proportional to the size of the changes, not of the table.
        """
        current = self.version()
        if receipts and self._holds(current, receipts):
            return
        small_bytes = (
            SMALL_FOLDER_BYTES if self.small_bytes is None else self.small_bytes
        )
        retained = _folders_to_skip_compacting(current.folders, small_bytes)
        rewrite_df = self._scan(
            folder for folder in current.folders if folder not in retained
        )
        self._publish(
            current, retained, self.fold(rewrite_df.unionByName(changes)), receipts
        )

    def replace(self, rows: DataFrame, receipts: CommitMarkers | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``receipts`` are already committed."""
        current = self.version()
        if not (receipts and self._holds(current, receipts)):
            self._publish(current, {}, rows, receipts)

    def compact(self) -> None:
        """Rewrite the table as a single folder, so that reading it is a plain scan again."""
        if len(self.version().folders) > 1:
            self.replace(self.read())

    def version(self) -> TableVersion:
        """Find the latest committed version by binary search; version numbers have no gaps."""

        def is_uncommitted(number: int) -> bool:
            return not filesystem.exists(self.spark, self._version_path(number))

        upper = 1
        while not is_uncommitted(upper):
            upper *= 2
        latest = (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_uncommitted) - 1
        )
        if latest == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(filesystem.read_text(self.spark, self._version_path(latest)))
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _publish(
        self,
        current: TableVersion,
        retained: dict[str, int],
        rows: DataFrame,
        receipts: CommitMarkers | None,
    ) -> None:
        folder = self._own.new_name()
        location = f"{self.path}/data/{folder}"
        (
            rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        ).write.parquet(location)
        version = TableVersion(
            number=current.number + 1,
            folders={**retained, folder: filesystem.size(self.spark, location)},
            receipts=self._roll_receipts(current.receipts, receipts or {}),
        )
        version_json = json.dumps(asdict(version))
        filesystem.publish_text(
            self.spark, self._version_path(version.number), version_json
        )
        self._superseded.append(current.folders.keys() - retained.keys())
        if len(self._superseded) > self.grace_updates:
            for name in self._superseded.popleft():
                self._own.discard(name)

    def _holds(self, current: TableVersion, receipts: CommitMarkers) -> bool:
        """Return whether every batch in ``receipts`` is already committed."""

        def get_last_batch_id(name: str) -> int:
            if name in current.receipts:
                return current.receipts[name]
            markers = filesystem.list_names(self.spark, self._marker_folder(name))
            return max(
                (int(marker) for marker in markers if marker.isdigit()), default=-1
            )

        return all(
            get_last_batch_id(name) >= batch_id for name, batch_id in receipts.items()
        )

    def _roll_receipts(
        self, committed: CommitMarkers, new: CommitMarkers
    ) -> dict[str, int]:
        """Return the next version's commit markers, evicting the oldest to marker files.

        Only committed markers are evicted, so the files stay valid if the next commit fails.
        """
        previous = deque(item for item in committed.items() if item[0] not in new)
        while previous and len(previous) + len(new) > RECENT_RECEIPTS:
            name, batch_id = previous.popleft()
            marker_path = f"{self._marker_folder(name)}/{batch_id}"
            if not filesystem.exists(self.spark, marker_path):
                filesystem.publish_text(self.spark, marker_path, name)
        return {**dict(previous), **new}

    def _marker_folder(self, commit_name: str) -> str:
        return (
            f"{self.path}/receipts/{hashlib.sha256(commit_name.encode()).hexdigest()}"
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def _folders_to_skip_compacting(
    folders: dict[str, int], small_bytes: int
) -> dict[str, int]:
    """Return the oldest folders that are not yet worth compacting."""
    retained, newer_bytes = {}, sum(folders.values())
    for folder, size in folders.items():
        newer_bytes -= size
        if size <= small_bytes or newer_bytes >= REWRITE_SHARE * size:
            break
        retained[folder] = size
    return retained
