"""Reading and writing histories: CSV files, stored tables, the workspace folder."""

from .csv import csv_scan, csv_sink
from .tables import create_table, replace_table
from .workspace import checkpoint_root, scratch_path

__all__ = ["checkpoint_root", "create_table", "csv_scan", "csv_sink", "replace_table", "scratch_path"]
