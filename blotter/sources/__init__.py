"""Sources and sinks: the incident export, lookup tables, CSV folders and tables."""

from blotter.sources.csv import read_csv, write_csv
from blotter.sources.incidents import (
    community_areas,
    incident_entries,
    incident_reports,
    incident_updates,
    iucr_codes,
    read_incident_csv,
    read_incidents,
    table_path,
)
from blotter.sources.tables import create_table_as, read_partitioned, write_partitioned

__all__ = [
    "community_areas",
    "create_table_as",
    "incident_entries",
    "incident_reports",
    "incident_updates",
    "iucr_codes",
    "read_csv",
    "read_incident_csv",
    "read_incidents",
    "read_partitioned",
    "table_path",
    "write_csv",
    "write_partitioned",
]
