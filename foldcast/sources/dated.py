"""A date-partitioned dataset that tracks complete partitions with commit markers."""

import hashlib
import json
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar, parse_date
from foldcast.sources.csv_files import ONE_LINE_ROWS, WRITE_OPTIONS, read_dated_csv
from foldcast.sources.files import HadoopFileSystem

# Written last, inside the partition directory, so that overwriting the partition removes it.
_COMMIT_MARKER = "_COMPLETE"


class _CommitMetadata(NamedTuple):
    """Contents of a commit marker: the run number, schema hash and definition hash."""

    run: str
    columns: str = ""
    definition: str = ""


@dataclass(frozen=True)
class DatedStore:
    """A dataset stored as Hive-style partitions, `<folder>/<date_column>=<date>`.

    A partition is complete only once it has a commit marker, which distinguishes an empty partition
    from a missing or partially written one. If `definition` is set, partitions written under a
    different definition are treated as missing. The CSV format does not support multiline values.
    """

    spark: SparkSession
    folder: str
    date_column: str = AS_OF
    file_format: Literal["parquet", "csv"] = "parquet"
    definition: str = ""

    def defined_by(self, *components: object) -> "DatedStore":
        """Return a copy whose definition is a hash of `components`, e.g. rules and query text."""
        return replace(self, definition=_digest(components))

    def location(self, day: date) -> str:
        return f"{self.folder}/{self.date_column}={day}"

    def complete_dates(self) -> dict[date, int]:
        """Map each complete date to the 1-based number of the run that wrote it."""
        return {
            day: int(commit.run)
            for day, commit in self._stamps().items()
            if self.definition in ("", commit.definition)
        }

    def missing_dates(self, calendar: Calendar) -> list[date]:
        """Return the dates in `calendar` whose partitions are missing or incomplete."""
        complete = self.complete_dates()
        return [day for day in calendar if day not in complete]

    def next_run(self) -> int:
        return (
            max((int(commit.run) for commit in self._stamps().values()), default=0) + 1
        )

    def write(
        self, df: DataFrame, calendar: Calendar, run_number: int | None = None
    ) -> None:
        """Overwrite the partitions for `calendar` in one job. `df` must contain no other dates.

        Existing partitions stay readable until the job succeeds, and other partitions are untouched.
        Several writes can share a `run_number`; by default each write starts a new run.
        """
        fs = HadoopFileSystem(self.spark)
        schema_hash = _digest(df.drop(self.date_column).dtypes)
        commit = _CommitMetadata(
            str(run_number or self.next_run()), schema_hash, self.definition
        )
        previous_files = {day: fs.any_entry(self.location(day)) for day in calendar}
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.date_column).save(self.folder)
        for day in calendar:
            # Dynamic partition overwrite only replaces partitions that received rows.
            is_stale = previous_files[day] is not None and fs.exists(
                previous_files[day]
            )
            if is_stale or fs.any_entry(self.location(day)) is None:
                empty_df = self.spark.createDataFrame([], df.schema).drop(
                    self.date_column
                )
                self._writer(empty_df.limit(0)).save(self.location(day))
            fs.write_line(f"{self.location(day)}/{_COMMIT_MARKER}", " ".join(commit))

    def read(self, calendar: Calendar, schema: str | None = None) -> DataFrame:
        """Read the partitions for `calendar`: the date column, then `schema` or all other columns.

        Raises:
            FileNotFoundError: A partition is missing or incomplete.
            ValueError: The partitions have different definitions or schemas.
        """
        if missing := self.missing_dates(calendar):
            raise FileNotFoundError(
                f"{self.folder} lacks {', '.join(map(str, missing))}"
            )
        commits = self._stamps()
        if (
            len({(commits[day].columns, commits[day].definition) for day in calendar})
            > 1
        ):
            raise ValueError(
                f"{self.folder} holds {calendar} under different definitions"
            )
        if self.file_format == "csv":
            return read_dated_csv(
                self.spark,
                self.folder,
                schema,
                self.date_column,
                calendar,
                ONE_LINE_ROWS,
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.option("basePath", self.folder).parquet(
            *map(self.location, calendar)
        )
        date_col = F.col(self.date_column).cast("date").alias(self.date_column)
        return df.select(date_col, F.expr(f"* EXCEPT ({self.date_column})"))

    def _stamps(self) -> dict[date, _CommitMetadata]:
        fs, commits = HadoopFileSystem(self.spark), {}
        for entry in fs.entries(self.folder):
            marker_path = f"{self.folder}/{entry.name}/{_COMMIT_MARKER}"
            if entry.is_folder and fs.exists(marker_path):
                day = parse_date(entry.name.removeprefix(f"{self.date_column}="))
                commits[day] = _CommitMetadata(*fs.first_line(marker_path).split())
        return commits

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = WRITE_OPTIONS if self.file_format == "csv" else {}
        return df.write.format(self.file_format).options(**options).mode("overwrite")


def _digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value, default=str).encode()).hexdigest()[:24]
