"""Readers for the landed API responses and the stored artifact tables."""

from vitrine.sources.tables import (
    ARTIFACT_TABLES,
    COLOR_COLUMNS,
    MEDIA_COLUMNS,
    METADATA_COLUMNS,
    read_table,
    register_views,
    table_path,
)

__all__ = [
    "ARTIFACT_TABLES",
    "COLOR_COLUMNS",
    "MEDIA_COLUMNS",
    "METADATA_COLUMNS",
    "read_table",
    "register_views",
    "table_path",
]
