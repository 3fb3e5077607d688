"""Storage layout for a backfill's catalogs, ledgers, deliveries and results."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, year

from stationflow import schemas
from stationflow.functions.descriptors import RAIN, T_MAX, T_MIN
from stationflow.functions.times import station_date
from stationflow.operators.catalog import join_station_series
from stationflow.operators.ledger import exclude_tasks
from stationflow.operators.notes import get_invalid_tasks
from stationflow.operators.payloads import parse_payloads
from stationflow.runtime import new_scratch_path
from stationflow.schemas import MEASUREMENT_KEY, SERIES_YEAR_KEY, STORED_SERIES_KEY
from stationflow.sources import deliveries
from stationflow.sources.dataset import Dataset, PartitionSpec, SeedSource
from stationflow.sources.formats import (
    Csv,
    Format,
    JsonArrays,
    JsonLines,
    JsonObjects,
    Parquet,
    TextLines,
)
from stationflow.sources.note_files import read_note_lines

# Column aliases used in the service's series list and in ledgers and fragments written by other tools.
SERIES_ALIASES = {"begin_time": "begin", "end_time": "end"}
LEDGER_ALIASES = {"from_date": "from", "to_date": "to", "row_count": "count"}
FRAGMENT_ALIASES = {"start_ts": "start", "stop_ts": "stop"}

# Optional seed files that other tools may have written to the workspace folder.
STATION_FILE = "station_infos.json"
SERIES_FILE = "series_infos.json"
LEDGER_FILE = "requests.csv"
LEGACY_LEDGER_FILE = "requests.json"
PAYLOAD_FILE = "payloads.json"
TEMPERATURE_FRAGMENTS = "fragments"

# Live tables are refreshed from the store in whole station-year partitions.
YEAR_PARTITIONING = PartitionSpec(
    "id string, year int", lambda: [col("id"), col("year")]
)
YEAR_PARTITIONING_FROM_DAY = PartitionSpec(
    "id string, year int", lambda: [col("id"), year("day")]
)
YEAR_PARTITIONING_FROM_START_TS = PartitionSpec(
    "id string, year int", lambda: [col("id"), year(station_date("start_ts"))]
)


@dataclass(frozen=True)
class Store:
    """The tables stored for one set of variables."""

    name: str
    observations: Dataset
    resolved_stations: Dataset
    quarantine: Dataset
    archived_copies: Dataset
    merged: Dataset
    merge_log: Dataset


class Workspace:
    """Defines all tables and folders under `root`, which must be accessible to every executor.

    The three ingest inputs may be at external paths, which are treated as read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        report_folder: str | None = None,
        payload_file: str | None = None,
        station_file: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root

        station_file = station_file or f"{root}/{STATION_FILE}"
        payload_file = payload_file or f"{root}/{PAYLOAD_FILE}"
        self.stations = self._seeded(
            "stations", JsonArrays(schemas.STATIONS), station_file
        )
        self.series = self._seeded(
            "series",
            JsonArrays(schemas.SERIES, SERIES_ALIASES),
            f"{root}/{SERIES_FILE}",
        )
        self.ledger = self._seeded(
            "ledger", Csv(schemas.LEDGER, LEDGER_ALIASES), f"{root}/{LEDGER_FILE}"
        )
        self.legacy_ledger = self._seeded(
            "legacy", JsonObjects(schemas.LEGACY_LEDGER), f"{root}/{LEGACY_LEDGER_FILE}"
        )
        self.payload_log = self._seeded(
            "payload_log", JsonObjects(schemas.PAYLOAD_LOG), payload_file, "task"
        )

        self.outbox = self._table("outbox", JsonLines(schemas.OUTBOX))
        self.oversize_items = self._table("oversize_items", Parquet(schemas.WORK_ITEMS))
        self.deferred_holes = self._table(
            "deferred_holes", Parquet(schemas.DEFERRED_GAPS)
        )
        self.unmatched_legacy = self._table(
            "unmatched_legacy", Parquet(schemas.LEGACY_REQUESTS)
        )
        self.failure_model = self._table("failure_model", TextLines("name string"))

        self.report_folder = report_folder or f"{root}/reports"
        self.archive_folder = f"{root}/archives"
        self.arrivals = self._table("arrivals", Parquet(schemas.ARRIVALS), "file_name")
        self.unpacked = self._table(
            "unpacked", Parquet(schemas.ARCHIVE_MEMBERS), "archive"
        )

        self.temperatures = self.store([T_MIN, T_MAX])
        self.rain = self.store([RAIN])
        self.station_list = self._table("station_list", Csv(schemas.STATION_LIST))
        self.orphan_tasks = self._table("orphan_tasks", TextLines("task string"))
        self.duplicates = self._table("duplicates", Parquet(schemas.OBSERVATIONS))
        self.stations_with_data = self._table(
            "stations_with_data", Parquet(schemas.OBSERVATIONS)
        )
        self.daily_rain = self._table("daily_rain", Parquet(schemas.DAILY_RAIN))
        self.published = self._table("published", Parquet(schemas.PUBLISHED))

        self.daily = self._table(
            "daily",
            Parquet(schemas.DAILY),
            "id",
            "day",
            pieces=YEAR_PARTITIONING_FROM_DAY,
        )
        self.duplicate_alerts = self._table(
            "duplicate_alerts",
            Parquet(schemas.DUPLICATE_ALERTS),
            *MEASUREMENT_KEY,
            pieces=YEAR_PARTITIONING_FROM_START_TS,
        )
        self.series_progress = self._table(
            "series_progress", Parquet(schemas.SERIES_PROGRESS), *STORED_SERIES_KEY
        )
        self.yearly_progress = self._table(
            "yearly_progress",
            Parquet(schemas.YEARLY_PROGRESS),
            *SERIES_YEAR_KEY,
            pieces=YEAR_PARTITIONING,
        )
        self.monitor_log = self._table("monitor_log", Parquet(schemas.CHANGE_LOG))
        self.delivery_delays = self._table(
            "delivery_delays", Parquet(schemas.DELIVERY_DELAYS), "task"
        )
        self.reply_rates = self._table(
            "reply_rates", Parquet(schemas.REPLY_RATES), "email", "hour_start"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the shared scratch folder, for trial runs."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def store(self, variables: Collection[str]) -> Store:
        """Return the store for a set of variables.

        An ingest replaces all rows of a task, so each set has its own store: ingesting rain must not overwrite
        temperatures. Observations are too large to auto-compact, so a separate job compacts them.
        """
        name = "-".join(sorted(set(variables)))
        folder = f"stores/{name}"
        observations = self._table(
            f"{folder}/observations", Parquet(schemas.OBSERVATIONS), "task"
        )
        if set(variables) == {T_MIN, T_MAX}:
            seed_format = Parquet(schemas.OBSERVATIONS, aliases=FRAGMENT_ALIASES)
            observations = replace(
                observations,
                seed=SeedSource(
                    f"{self.root}/{TEMPERATURE_FRAGMENTS}", seed_format, "*.parquet"
                ),
            )
        return Store(
            name,
            replace(observations, max_changes=None),
            self._table(
                f"{folder}/resolved_stations",
                Parquet(schemas.RESOLVED_STATIONS),
                "task",
            ),
            self._table(f"{folder}/quarantine", Parquet(schemas.REJECTS), "file_name"),
            self._table(
                f"{folder}/archived_copies",
                Parquet(schemas.ARCHIVED_COPIES),
                "member_name",
            ),
            self._table(f"{folder}/merged", Parquet(schemas.MERGED), *SERIES_YEAR_KEY),
            self._table(f"{folder}/merge_log", Parquet(schemas.CHANGE_LOG)),
        )

    def catalog(self, station_columns: str = "", series_columns: str = "") -> DataFrame:
        """Return the decoded series joined to their stations. Both catalogs must exist.

        Extra columns from either catalog, given as DDL such as "town string, owner string", follow the standard ones.
        """
        stations = self.stations.with_columns(station_columns)
        series = self.series.with_columns(series_columns)
        return join_station_series(stations.require(), series.require())

    def payloads(self) -> DataFrame:
        """Return the parsed payload log. It must exist, as it is needed to validate reports against their requests."""
        return parse_payloads(self.payload_log.require())

    def notes(self) -> DataFrame:
        """Read the lines of the manually maintained task notes."""
        return read_note_lines(self.spark, self.root)

    def valid_requests(self) -> DataFrame:
        """Return the ledger rows, excluding tasks marked invalid."""
        return exclude_tasks(self.ledger.read(), get_invalid_tasks(self.notes()))

    def reports(self) -> DataFrame:
        """Read the delivered reports."""
        return deliveries.read_reports(self.spark, self.report_folder)

    def archives(self) -> DataFrame:
        """Read the delivered archives."""
        return deliveries.read_archives(self.spark, self.archive_folder)

    def named_archives(self, names_df: DataFrame) -> DataFrame:
        """Read the delivered archives listed in `names_df`, with arrival times. Other archives are not loaded."""

        def select_archives(listing_df: DataFrame) -> DataFrame:
            return self.with_arrival_times(
                listing_df.join(names_df, "file_name", "left_semi")
            )

        return deliveries.read_archives(
            self.spark, self.archive_folder, select_archives
        )

    def with_arrival_times(
        self, df: DataFrame, file_name_column: str = "file_name"
    ) -> DataFrame:
        """Override `received_at` with the latest time in `arrivals`, if any, since copying a file resets its mtime.

        The lookup has one row per file name, so Spark eliminates the join when the times are unused.
        """
        arrivals_by_file = self.arrivals.read().groupBy(
            col("file_name").alias(file_name_column)
        )
        joined_df = df.join(
            arrivals_by_file.agg(F.max("received_at").alias("logged_at")),
            file_name_column,
            "left",
        )
        return joined_df.withColumn(
            "received_at", coalesce("logged_at", "received_at")
        ).select(*df.columns)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location from which a stream resumes after a restart."""
        return f"{self.root}/progress/{stream_name}"

    def _table(
        self,
        name: str,
        file_format: Format,
        *key: str,
        pieces: PartitionSpec | None = None,
    ) -> Dataset:
        return Dataset(
            self.spark, f"{self.root}/{name}", file_format, key, pieces=pieces
        )

    def _seeded(
        self, name: str, file_format: Format, seed_path: str, *key: str
    ) -> Dataset:
        return Dataset(
            self.spark,
            f"{self.root}/{name}",
            file_format,
            key,
            SeedSource(seed_path, file_format),
        )
