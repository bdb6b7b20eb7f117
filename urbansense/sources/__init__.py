"""Source readers, declared schemas and result writers."""

from urbansense.sources.readers import (
    read_air_quality_export,
    read_detector_points,
    read_roads,
    read_source,
    read_table,
    table_path,
)
from urbansense.sources.schemas import SOURCE_SCHEMAS
from urbansense.sources.writers import path_exists, write_table

__all__ = [
    "SOURCE_SCHEMAS",
    "path_exists",
    "read_air_quality_export",
    "read_detector_points",
    "read_roads",
    "read_source",
    "read_table",
    "table_path",
    "write_table",
]
