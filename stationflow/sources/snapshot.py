"""Snapshots of a backfill as a folder of Parquet tables, used for backups, analysis and trial job runs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.functions.text import ARCHIVE_ENDING, REPORT_ENDING
from stationflow.operators.catalog import join_station_series
from stationflow.operators.ledger import exclude_tasks
from stationflow.operators.notes import get_invalid_tasks
from stationflow.operators.numbering import with_row_numbers
from stationflow.operators.payloads import parse_payloads
from stationflow.runtime import (
    WHOLE_FILE_SETTINGS,
    run_concurrently,
    session_settings,
    rebalance_scan,
)
from stationflow.sources import filesystem
from stationflow.sources.deliveries import write_files
from stationflow.sources.formats import no_rows
from stationflow.sources.note_files import write_notes
from stationflow.sources.streams import parquet_stream
from stationflow.sources.workspace import Workspace

TABLE_SCHEMAS = {
    "station_catalog": schemas.STATIONS,
    "series_catalog": schemas.SERIES,
    "series_refresh": schemas.SERIES,
    "request_ledger": schemas.LEDGER,
    "legacy_ledger": schemas.LEGACY_LEDGER,
    "payload_log": schemas.PAYLOAD_LOG,
    "task_notes": schemas.TASK_NOTES,
    "service_replies": schemas.REPLIES,
    "report_files": schemas.REPORT_FILES,
    "report_archives": schemas.REPORT_ARCHIVES,
    "observations": schemas.OBSERVATIONS,
    "rain_observations": schemas.OBSERVATIONS,
}

DELIVERY_SUFFIXES = {"report_files": REPORT_ENDING, "report_archives": ARCHIVE_ENDING}

# The refreshed series list and the service replies are job inputs and are not stored in a workspace.
WORKSPACE_TABLES = tuple(
    name for name in TABLE_SCHEMAS if name not in ("series_refresh", "service_replies")
)


@dataclass(frozen=True)
class Snapshot:
    """A folder that stores each table as `<name>.parquet`, either a single file or a folder of part files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        # A streaming source needs a folder or a glob; this glob matches the table whether it is a file or a folder.
        return parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )

    def catalog(self) -> DataFrame:
        """Return the decoded series joined to their stations."""
        return join_station_series(self["station_catalog"], self["series_catalog"])

    def payloads(self) -> DataFrame:
        """Return the payload log parsed into typed columns."""
        return parse_payloads(self["payload_log"])

    def valid_requests(self) -> DataFrame:
        """Return the ledger rows, excluding tasks marked invalid."""
        return exclude_tasks(
            self["request_ledger"], get_invalid_tasks(self["task_notes"])
        )

    def reports(self) -> DataFrame:
        """Return report file names and contents. Text compresses well, so even a small table needs rebalancing."""
        return rebalance_scan(self["report_files"].select("file_name", "content"))

    def save(self, workspace: Workspace) -> None:
        """Export a workspace to the snapshot folder, which must not already contain its tables."""

        def read_deliveries(
            folder: str, read: Callable[[], DataFrame], schema: str
        ) -> DataFrame:
            if filesystem.exists(self.spark, folder):
                return workspace.with_arrival_times(read())
            return no_rows(self.spark, schema)

        tables = {
            "station_catalog": workspace.stations.read(),
            "series_catalog": workspace.series.read(),
            "request_ledger": workspace.ledger.read(),
            "legacy_ledger": workspace.legacy_ledger.read(),
            "payload_log": workspace.payload_log.read(),
            "task_notes": with_row_numbers(
                workspace.notes(), ["file_name", "place"], "line_id"
            ).drop("place"),
            "report_files": read_deliveries(
                workspace.report_folder, workspace.reports, schemas.REPORT_FILES
            ),
            "report_archives": read_deliveries(
                workspace.archive_folder, workspace.archives, schemas.REPORT_ARCHIVES
            ),
            "observations": workspace.temperatures.observations.read(),
            "rain_observations": workspace.rain.observations.read(),
        }
        run_concurrently(
            self.spark,
            *[
                partial(df.write.parquet, self._path(name))
                for name, df in tables.items()
            ],
        )

    def restore(self, *names: str, root: str | None = None) -> Workspace:
        """Restore the named tables unchanged into a new workspace at `root`, or a scratch workspace by default."""
        workspace = (
            Workspace(self.spark, root) if root else Workspace.scratch(self.spark)
        )
        if filesystem.list_child_names(self.spark, workspace.root):
            raise FileExistsError(f"{workspace.root} is not empty")

        writers = {
            "station_catalog": workspace.stations.seed.create,
            "series_catalog": workspace.series.seed.create,
            "request_ledger": workspace.ledger.seed.create,
            "legacy_ledger": workspace.legacy_ledger.seed.create,
            "payload_log": workspace.payload_log.seed.create,
            "task_notes": partial(write_notes, folder=workspace.root),
            "report_files": partial(write_files, folder=workspace.report_folder),
            "report_archives": partial(write_files, folder=workspace.archive_folder),
            "observations": workspace.temperatures.observations.overwrite,
            "rain_observations": workspace.rain.observations.overwrite,
        }
        writes = [partial(writers[name], self[name]) for name in names]
        if arrival_dfs := [
            self._arrivals(name) for name in names if name in DELIVERY_SUFFIXES
        ]:
            writes.append(
                partial(
                    workspace.arrivals.overwrite, reduce(DataFrame.union, arrival_dfs)
                )
            )
        # Apply the settings around all writes so the first to finish does not reset them while others are running.
        with session_settings(self.spark, WHOLE_FILE_SETTINGS):
            run_concurrently(self.spark, *writes)
        return workspace

    def _arrivals(self, name: str) -> DataFrame:
        """Return arrival records for files with the suffix their folder expects.

        Only these files are ever read, and their names cannot collide across folders.
        """
        return (
            self[name]
            .filter(col("file_name").endswith(DELIVERY_SUFFIXES[name]))
            .drop("content")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
