"""Clickstream sessionization on PySpark: load clickstream exports into a session table and run reports on it."""

from clickloom.operators.events import stored_events, timestamped_events, usable_events
from clickloom.operators.sessions import sessionize
from clickloom.parameters import DayRange
from clickloom.plans.deliveries import merge_delivery
from clickloom.plans.load import Load, run_load
from clickloom.plans.report import load_then_report, run_report
from clickloom.session import build_session
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import read_days
from clickloom.sources.exports import read_csv_events, read_parquet_events
from clickloom.sources.ledger import RunLedger

__all__ = [
    "CatalogTable",
    "DayRange",
    "Load",
    "RunLedger",
    "build_session",
    "load_then_report",
    "merge_delivery",
    "read_csv_events",
    "read_days",
    "read_parquet_events",
    "run_load",
    "run_report",
    "sessionize",
    "stored_events",
    "timestamped_events",
    "usable_events",
]
