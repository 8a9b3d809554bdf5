"""Declared schemas, readers and writers."""

from fieldwork.sources.schemas import SCHEMAS
from fieldwork.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"
           ]
