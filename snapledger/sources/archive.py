"""The archive of dated downloads: file selection per date, run scheduling and loading of rows to compare.

The run schedule is computed on the driver from one record per date, so both it and the broadcast tables derived from
it are bounded by the number of dates. This lets every scan filter on explicit file IDs and prune the other files.
"""

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.dates import date_from_filename, suffix_from_filename
from snapledger.functions.numbers import lenient_integer
from snapledger.operators.alignment import (
    align_series,
    first_row_hash,
    first_row,
    apply_with_single_shuffle,
)
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import PROGRAMS, DiffSpec, SnapshotDiff
from snapledger.operators.footers import footer_rows
from snapledger.operators.joins import local_frame, fetch_rows_by_key
from snapledger.sources.cleaning import clean_programs

OK = "ok"
BASELINE = "baseline"
ERROR = "error"
UNREADABLE_PREVIOUS = "unreadable_previous"
OVERSIZED = "oversized"
BLOCKED = (ERROR, UNREADABLE_PREVIOUS, OVERSIZED)

# Without an explicit row limit, a download above this multiple of the first one's size is assumed to be unfiltered.
MAX_GROWTH_RATIO = Fraction(14, 10)
NO_ROW_LIMIT = 2**63 - 1


@dataclass(frozen=True)
class ArchivedFile:
    """The file selected for a date. Imported files can be overwritten in place, which ``fingerprint`` detects."""

    file_id: int
    date: dt.date
    readable: bool
    absent_columns: tuple[str, ...]
    fingerprint: int | None = None

    @property
    def version(self) -> tuple[int, int | None]:
        """A version key that is stable as long as the file's rows are unchanged."""
        return self.file_id, self.fingerprint


@dataclass(frozen=True)
class FileSize:
    """A file's clean row count and the ``row_pos`` at which its footer starts."""

    clean_rows: int = 0
    footer_start: int | None = None


@dataclass(frozen=True)
class Run:
    """A comparison of a file with its predecessor. ``size`` refers to ``current``. Only ``ok`` runs emit changes."""

    current: ArchivedFile
    previous: ArchivedFile | None
    outcome: str
    size: FileSize | None

    @property
    def date(self) -> dt.date:
        return self.current.date

    @property
    def previous_date(self) -> dt.date | None:
        return self.previous.date if self.previous else None

    @property
    def files(self) -> list[ArchivedFile]:
        return [self.previous, self.current] if self.previous else [self.current]

    @property
    def absent_columns(self) -> list[str]:
        return sorted({name for file in self.files for name in file.absent_columns})


def get_run_files(runs: Iterable[Run]) -> list[ArchivedFile]:
    """Return the distinct files compared by the given runs, sorted by date."""
    return sorted(
        {file for run in runs for file in run.files}, key=lambda file: file.date
    )


def get_dated_files(files: DataFrame) -> DataFrame:
    """Parse ``snapshot_date`` and ``suffix`` from each file name and drop files without a date."""
    parsed = {
        "snapshot_date": date_from_filename("file_name"),
        "suffix": suffix_from_filename("file_name"),
    }
    return files.withColumns(parsed).filter(F.isnotnull("snapshot_date"))


def compute_file_sizes(rows: DataFrame) -> DataFrame:
    """Compute ``clean_rows`` and ``footer_start`` per non-empty file. Reads three columns without shuffling them."""
    has_key = F.isnotnull(lenient_integer("program_code")).cast("int")
    row_weights = rows.select("file_id", has_key.alias("weight"))
    footer_weights = footer_rows(rows).select(
        "file_id", (-has_key).alias("weight"), "row_pos"
    )
    return (
        row_weights.unionByName(footer_weights, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.sum("weight").alias("clean_rows"), F.min("row_pos").alias("footer_start")
        )
    )


class Archive:
    """A listing of downloaded files and their raw rows.

    The *chosen* file for a date is the one with the highest suffix, with ties broken by highest ID. It is a *snapshot*
    if it is readable and has at most ``row_limit`` clean rows. ``sizes`` caches file sizes and can be prepopulated
    from an earlier job or an imported listing.
    """

    def __init__(self, files: DataFrame, rows: DataFrame, row_limit: int | None = None):
        self.spark = rows.sparkSession
        self.files = files
        self.rows = rows
        self.sizes: dict[int, FileSize] = {}
        self._row_limit = row_limit

    def with_files(self, files: DataFrame) -> "Archive":
        """Return an archive with a different file listing but the same rows, row limit and size cache."""
        archive = Archive(files, self.rows, self.row_limit)
        archive.sizes = self.sizes
        return archive

    def extended_by(self, files: DataFrame, rows: DataFrame) -> "Archive":
        """Return the union of this archive and the given files and rows."""
        return Archive(
            union_by_name(self.files, files),
            self.rows.unionByName(rows),
            self._row_limit,
        )

    @cached_property
    def chosen(self) -> list[ArchivedFile]:
        """The chosen file for each date, sorted by date."""
        stat_cols = [
            name
            for name in ("fingerprint", "clean_rows", "footer_start")
            if name in self.files.columns
        ]
        latest = F.max_by(
            F.struct("file_id", "readable", "absent_columns", *stat_cols),
            F.struct("suffix", "file_id"),
        )
        chosen_files = []
        for date, file in sorted(
            get_dated_files(self.files).groupBy("snapshot_date").agg(latest).collect()
        ):
            absent_cols = tuple(filter(None, file.absent_columns or ()))
            lookup = file.asDict()
            chosen_files.append(
                ArchivedFile(
                    file.file_id,
                    date,
                    file.readable,
                    absent_cols,
                    lookup.get("fingerprint"),
                )
            )
            if lookup.get("clean_rows") is not None:
                self.sizes[file.file_id] = FileSize(file.clean_rows, file.footer_start)
        return chosen_files

    @property
    def row_limit(self) -> int | None:
        """The maximum clean row count of a snapshot, or ``None`` if unset and no file is readable yet."""
        if self._row_limit is None and self._yardstick:
            return int(self.size(self._yardstick[0]).clean_rows * MAX_GROWTH_RATIO)
        return self._row_limit

    @property
    def _yardstick(self) -> list[ArchivedFile]:
        return (
            [file for file in self.chosen if file.readable][:1]
            if self._row_limit is None
            else []
        )

    def measure(self, files: Iterable[ArchivedFile]) -> None:
        """Compute and cache the sizes of ``files`` and of the row limit's reference file in a single pass."""
        uncached = {
            file
            for file in [*files, *self._yardstick]
            if file.readable and file.file_id not in self.sizes
        }
        if uncached:
            size_rows = compute_file_sizes(self.raw_rows(uncached)).collect()
            self.sizes |= {file.file_id: FileSize() for file in uncached}
            self.sizes |= {
                row.file_id: FileSize(row.clean_rows, row.footer_start)
                for row in size_rows
            }

    def size(self, file: ArchivedFile) -> FileSize:
        """Return the size of a readable file, computing it if it is not cached."""
        if file.file_id not in self.sizes:
            self.measure([file])
        return self.sizes[file.file_id]

    def snapshots_among(self, files: Sequence[ArchivedFile]) -> list[ArchivedFile]:
        """Return the files that are readable and within the row limit."""
        self.measure(files)
        limit = self.row_limit
        return [
            file
            for file in files
            if file.readable and self.size(file).clean_rows <= limit
        ]

    def snapshots(self) -> list[ArchivedFile]:
        """Return all snapshots, sorted by date."""
        return self.snapshots_among(self.chosen)

    def latest_snapshots(
        self, count: int = 1, until: dt.date = dt.date.max
    ) -> list[ArchivedFile]:
        """Return up to ``count`` latest snapshots on or before ``until``, scanning older files only as needed."""
        lookback = count
        files = [file for file in self.chosen if file.date <= until]
        while len(
            snapshots := self.snapshots_among(files[-lookback:])
        ) < count and lookback < len(files):
            lookback *= 2
        return snapshots[-count:]

    def pairs(self) -> list[Run]:
        """Return a run for each pair of consecutive snapshots, skipping invalid files."""
        return self.runs(self.snapshots())[1:]

    def latest_pair(self) -> Run | None:
        """Return the run comparing the last two snapshots, or ``None`` if there are fewer than two."""
        latest = self.latest_snapshots(2)
        return self.runs(latest)[1] if len(latest) == 2 else None

    def runs(self, files: Sequence[ArchivedFile] | None = None) -> list[Run]:
        """Build one run per file, defaulting to the chosen files. An invalid file blocks its own run and the next."""
        files = self.chosen if files is None else files
        valid_files = set(self.snapshots_among(files))

        def get_outcome(current: ArchivedFile, previous: ArchivedFile | None) -> str:
            if not current.readable:
                return ERROR
            if previous is None:
                return BASELINE
            if not previous.readable:
                return UNREADABLE_PREVIOUS
            return OK if {current, previous} <= valid_files else OVERSIZED

        return [
            Run(
                current,
                previous,
                get_outcome(current, previous),
                self.size(current) if current.readable else None,
            )
            for previous, current in pairwise([None, *files])
        ]

    def raw_rows(self, files: Iterable[ArchivedFile]) -> DataFrame:
        """Return the raw rows of the given files. The filter is pushed down to the scan."""
        file_ids = sorted(file.file_id for file in files)
        return self.rows.filter(
            f"file_id IN ({', '.join(map(str, file_ids))})" if file_ids else "false"
        )

    def clean_rows(self, files: Sequence[ArchivedFile]) -> DataFrame:
        """Return the clean rows of readable files, with ``snapshot_date`` and ``step`` (the index in ``files``)."""
        self.measure(files)
        metadata = [
            (file.file_id, step, file.date, self.size(file).footer_start)
            for step, file in enumerate(files)
        ]
        rows = self.raw_rows(files)
        if len(metadata) == 1:
            _, step, date, footer_start = map(F.lit, metadata[0])
            rows = rows.withColumns(
                {"step": step, "snapshot_date": date, "footer_start": footer_start}
            )
        else:
            lookup = local_frame(
                self.spark,
                metadata,
                "file_id bigint, step int, snapshot_date date, footer_start bigint",
            )
            rows = rows.join(F.broadcast(lookup), "file_id")
        return clean_programs(
            rows.filter("row_pos < footer_start").drop("footer_start")
        )

    def first_rows(
        self, files: Sequence[ArchivedFile], columns: Sequence[str]
    ) -> DataFrame:
        """Return the first row for each programme in each file."""
        key = ["program_id", "step", "snapshot_date"]
        return (
            self.clean_rows(files)
            .groupBy(*key)
            .agg(first_row(columns).alias("row"))
            .select(*key, "row.*")
        )

    def sides(self, run: Run | None) -> tuple[DataFrame, DataFrame]:
        """Return a run's current and previous clean rows. Both are empty if the run is ``None`` or not ``ok``."""
        if run is None or run.outcome != OK:
            return self.clean_rows([]), self.clean_rows([])
        return self.clean_rows([run.current]), self.clean_rows([run.previous])

    def both_sides(self, run: Run | None) -> DataFrame:
        """Read both :meth:`sides` of a run in a single scan, flagged by ``is_current``."""
        if run is None or run.outcome != OK:
            return self.clean_rows([]).withColumn("is_current", F.lit(True))
        is_current = F.col("file_id") == run.current.file_id
        prev_end, curr_end = (
            F.lit(self.size(file).footer_start).cast("bigint") for file in run.files
        )
        rows = self.raw_rows(run.files).filter(
            F.col("row_pos") < F.when(is_current, curr_end).otherwise(prev_end)
        )
        return clean_programs(rows.withColumn("is_current", is_current))

    def diff(self, run: Run | None, spec: DiffSpec = PROGRAMS) -> SnapshotDiff:
        """Build the snapshot diff for a run."""
        return SnapshotDiff(
            self.both_sides(run), spec, run.absent_columns if run else ()
        )

    def schedule(self, runs: Sequence[Run]) -> DataFrame:
        """Return the runs as a broadcast table. ``step`` is the current file's index in :func:`get_run_files`."""
        step_by_file = {file: step for step, file in enumerate(get_run_files(runs))}
        rows = [
            (step_by_file[run.current], run.date, run.previous_date, run.absent_columns)
            for run in runs
        ]
        schema = (
            "step int, run_date date, previous_date date, absent_columns array<string>"
        )
        return F.broadcast(local_frame(self.spark, rows, schema))

    def aligned(
        self,
        runs: Sequence[Run],
        state: Column,
        key: dict[str, Column] | None = None,
        together: str | Sequence[str] | None = None,
    ) -> DataFrame:
        """Align the current and previous sides of multiple runs. Their date ranges must not overlap.

        ``state`` aggregates a key's rows within a file. ``key`` maps key column names to expressions and defaults to
        ``program_id``. ``together`` names the key columns that :func:`apply_with_single_shuffle` partitions by.
        The result includes ``run_date``, ``previous_date`` and ``absent_columns``.
        """
        key = key or {"program_id": F.col("program_id")}
        rows = self.clean_rows(get_run_files(runs)).withColumns(key)
        align = partial(align_series, key=list(key), state=state)
        aligned = (
            apply_with_single_shuffle(rows, together, align)
            if together
            else align(rows)
        )
        return aligned.join(self.schedule(runs), "step").drop("step")

    def aligned_at(
        self, runs: Sequence[Run], positions: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Align only the rows identified by ``snapshot_date`` and ``row_pos`` in ``positions``, one per side.

        Its other columns, including ``program_id`` and ``run_date``, form the grouping key and are preserved.
        """
        row_key = ["snapshot_date", "row_pos"]
        fetched = fetch_rows_by_key(
            self.clean_rows(get_run_files(runs)),
            positions,
            [*row_key, "program_id"],
            together=["program_id"],
        )
        is_current = F.col("snapshot_date") == F.col("run_date")
        side_aggs = [
            first_row(columns, F.when(is_this_side, F.col("row_pos"))).alias(side)
            for side, is_this_side in (
                ("current", is_current),
                ("previous", ~is_current),
            )
        ]
        aligned = fetched.groupBy(
            *[name for name in positions.columns if name not in row_key]
        ).agg(*side_aggs)
        return aligned.join(self.schedule(runs).drop("step"), "run_date")

    def aligned_pairs(
        self,
        columns: Sequence[str],
        edited_only: bool = False,
        together: str | None = None,
    ) -> DataFrame:
        """Align each programme's first row across every pair of consecutive snapshots.

        ``edited_only`` excludes programmes that are on one side only or unchanged in the columns both files share.
        Rows are then compared by hash first, so only modified rows are sorted and shuffled in full. Otherwise all rows
        are sorted and shuffled, and ``together`` is passed to :meth:`aligned`.
        """
        pairs = self.pairs()
        if edited_only:
            return self.aligned_at(
                pairs, self._edited_positions(pairs, columns), columns
            )
        return self.aligned(pairs, first_row(columns), together=together)

    def _edited_positions(
        self, runs: Sequence[Run], columns: Sequence[str]
    ) -> DataFrame:
        """Locate modified first rows. Each row is hashed twice, as a file's two runs may skip different columns."""

        def hash_row(by_date: dict[dt.date, Run]) -> Column:
            skipped = {
                name: [
                    date for date, run in by_date.items() if name in run.absent_columns
                ]
                for name in columns
            }
            return first_row_hash(
                [
                    F.when(~F.col("snapshot_date").isin(skipped[name]), F.col(name))
                    for name in columns
                ]
            )

        state = F.struct(
            F.min("row_pos").alias("row_pos"),
            hash_row({run.date: run for run in runs}).alias("as_current"),
            hash_row({run.previous_date: run for run in runs}).alias("as_previous"),
        )
        return (
            self.aligned(runs, state)
            .filter("current.as_current <> previous.as_previous")
            .selectExpr(
                "program_id",
                "run_date",
                "stack(2, run_date, current.row_pos, previous_date, previous.row_pos) AS (snapshot_date, row_pos)",
            )
        )


def add_run_dates(changes: DataFrame, run: Run | None) -> DataFrame:
    """Add the run's ``run_date`` and ``previous_date``. Both come from the archive, never the system clock."""
    dates = {"run_date": run and run.date, "previous_date": run and run.previous_date}
    return changes.withColumns(
        {name: F.lit(date).cast("date") for name, date in dates.items()}
    )
