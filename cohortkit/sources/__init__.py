"""Readers and writers."""

from cohortkit.sources.bundles import bundle_scan
from cohortkit.sources.lake import (list_loads, model_view, table_replace,
                                    table_scan, table_write)
from cohortkit.sources.tables import read_table

__all__ = ["bundle_scan", "list_loads",
           "model_view", "table_replace", "table_scan", "table_write", "read_table"]
