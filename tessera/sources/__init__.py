"""Reading and writing tables: declared schemas, versioned outputs, JDBC."""

from tessera.sources.tables import SCHEMAS, load, load_distinct

__all__ = ["SCHEMAS", "load", "load_distinct"]
