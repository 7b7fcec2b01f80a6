"""Readers for landing extracts: Parquet tables and delimited text files."""

from stagekit.sources.csv import csv_scan_dir, csv_scan_snapshot, read_by_header, tsv_scan
from stagekit.sources.landing import LANDING_FOLDERS, CsvLanding, ParquetLanding, as_landing
from stagekit.sources.tables import EXTRACTS, read_extract

__all__ = [
    "EXTRACTS",
    "LANDING_FOLDERS",
    "CsvLanding",
    "ParquetLanding",
    "as_landing",
    "csv_scan_dir",
    "csv_scan_snapshot",
    "read_by_header",
    "read_extract",
    "tsv_scan",
]
