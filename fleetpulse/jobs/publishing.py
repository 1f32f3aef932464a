"""Publish the dashboards from a shared input configuration, as in a scheduled run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs import (
    csv_history,
    fortnight,
    hardware,
    heartbeat_index,
    network,
    operations,
    row_uptime,
    top_processes,
    zones,
)
from fleetpulse.jobs.incidents import HISTORY, HOURS, IncidentHistory
from fleetpulse.jobs.outcome import Outcome
from fleetpulse.jobs.tickets import TicketStore
from fleetpulse.operators.readings import filter_by_company
from fleetpulse.schemas import PROCESSES, TELEMETRY, Layer
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sources import landed, trusted
from fleetpulse.sources.database import read_dimension

SOURCES = ("landed", "trusted", "uploads", "csv")
FLEET_REPORTS = ("fortnight", "operations", "row_uptime")
REPORTS = ("top_processes", "hardware", "network", "incidents", "zones", *FLEET_REPORTS)
EXPORTS = ("incident_history", "trusted_csv")


@dataclass
class Publisher:
    """Writes each of the ``REPORTS`` and ``EXPORTS`` by dispatching to the method of the same name.

    ``source`` selects where agent data is read from: the landed tables in ``data_dir``, the trusted layer or
    the loaded uploads in ``output_dir``, or trusted CSV files under ``data_dir``. All other inputs are landed
    tables, with two exceptions: a ``database`` URL supplies the display registry, zone names and service contracts,
    and polled tickets merged in ``output_dir`` take precedence over the issue tracker's export.

    If ``company`` is set, only that company's documents are written. Agent data is also filtered to that company,
    except in the two reports that look up the company in the display registry.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    source: str = "landed"
    dates: Sequence[date] | None = None
    company: int | None = None
    hours: Sequence[int] = HOURS
    as_of: datetime | None = None
    limits: Sequence[AlertThreshold] = ALERT_THRESHOLDS
    database: str | None = field(default=None, repr=False)
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, reports: Sequence[str] = REPORTS) -> None:
        for report in reports:
            if self.company is None or report not in FLEET_REPORTS:
                getattr(self, report)()

    def top_processes(self) -> DataFrame:
        agent_dfs = self._rows(TELEMETRY, self.dates), self._rows(PROCESSES, self.dates)
        return top_processes.publish(
            *agent_dfs,
            self._table("displays"),
            self.output_dir,
            self.dates,
            self.company
        )

    def hardware(self) -> Outcome:
        agent_dfs = self.own_rows(TELEMETRY), self.own_rows(PROCESSES)
        return hardware.publish(*agent_dfs, self.output_dir, self.dates, self.company)

    def network(self) -> Outcome:
        return network.publish(
            self.own_rows(TELEMETRY), self.output_dir, self.dates, self.company
        )

    def incidents(self) -> Outcome:
        inputs = self._rows(TELEMETRY, self.dates), self._table("displays")
        return IncidentHistory(self.spark, self.output_dir).run(
            *inputs, self.dates, self.hours, self.company
        )

    def incident_history(self) -> None:
        IncidentHistory(self.spark, self.output_dir).publish(
            HISTORY, company=self.company
        )

    def zones(self) -> Outcome:
        if self.source == "landed":
            telemetry_df = filter_by_company(
                landed.read_alert_telemetry(self.spark, self.data_dir, self.dates),
                self.company,
            )
        else:
            telemetry_df = self.own_rows(TELEMETRY)
        inputs = telemetry_df, self._table("service_contracts"), self._table("zones")
        return zones.publish_dashboard(
            *inputs, self.output_dir, self.dates, self.limits, company=self.company
        )

    def fortnight(self) -> DataFrame:
        return fortnight.publish(
            self._masks, self._tickets(), self.output_dir, self.as_of
        )

    def operations(self) -> DataFrame:
        inputs = self._masks, self._tickets(), self._table("service_contracts")
        return operations.publish(*inputs, self.output_dir, self.as_of)

    def row_uptime(self) -> DataFrame:
        return row_uptime.publish(self._masks, self.output_dir, self.as_of)

    def trusted_csv(self) -> None:
        for layer in (TELEMETRY, PROCESSES):
            csv_history.export(
                self.own_rows(layer), layer, self.output_dir, per_company=True
            )

    def own_rows(self, layer: Layer) -> DataFrame:
        """Return the layer's rows, filtered to this run's dates and to the agents of its company."""
        return filter_by_company(self._rows(layer, self.dates), self.company)

    @cached_property
    def _masks(self) -> DataFrame:
        return heartbeat_index.refresh_index(
            self._rows(TELEMETRY, None), self.output_dir
        )

    def _rows(self, layer: Layer, dates: Sequence[date] | None) -> DataFrame:
        reader, base_dir = {
            "landed": (trusted.from_landed, self.data_dir),
            "trusted": (trusted.from_layer, self.output_dir),
            "uploads": (trusted.from_uploads, self.output_dir),
            "csv": (trusted.from_csv, self.data_dir),
        }[self.source]
        return reader(self.spark, layer, base_dir, dates)

    def _tickets(self) -> DataFrame:
        return TicketStore(self.spark, self.output_dir).over(
            landed.tickets(self.spark, self.data_dir)
        )

    def _table(self, name: str) -> DataFrame:
        if self.database is None:
            return landed.table(self.spark, self.data_dir, name)
        return read_dimension(self.spark, name, self.database, self.database_options)
