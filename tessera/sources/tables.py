"""Declared schemas of the source tables and the readers that use them.

Each source is one Parquet file or folder, ``<root>/<name>.parquet``. Reading
with a declared schema means no inference pass over the files, and column
pruning plus filter pushdown reach the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(("co_cd", _S), ("co_name", _S), ("district", _S)),
    "postal_codes": _schema(("pcode", _S), ("district_name", _S)),
    "shops": _schema(("shop_id", _S), ("shop_name", _S), ("rating", _I),
                     ("area", _S), ("co_cd", _S), ("emp_nbr", _I),
                     ("main_flg", _S), ("opened_on", _DATE)),
    "reservations": _schema(("reserve_id", _L), ("shop_id", _S),
                            ("reserve_name", _S), ("party_size", _I),
                            ("reserve_date", _DATE), ("status", _S),
                            ("note", _S), ("booked_at", _TS),
                            ("loaded_at", _TS)),
    "residents": _schema(("resident_id", _L), ("name", _S), ("phone_nbr", _S),
                         ("address", _S), ("pcode", _S), ("sex", _S),
                         ("age", _I), ("height", _D), ("weight", _D),
                         ("registered_at", _TS)),
    "receipts": _schema(("receipt_id", _L), ("cust_id", _L), ("shop_id", _S),
                        ("seq", _L), ("price", _I), ("payment", _S),
                        ("issued_at", _TS), ("loaded_at", _TS)),
    "price_history": _schema(("item_id", _L), ("year", _I), ("item_name", _S),
                             ("price_tax_ex", _I), ("price_tax_in", _I)),
    "daily_visits": _schema(("shop_id", _S), ("record_date", _DATE),
                            ("dow", _S), ("customers", _I)),
    "meter_readings": _schema(("meter_id", _S), ("seq", _I), ("val", _I),
                              ("read_at", _TS)),
    "address_moves": _schema(("resident_id", _L), ("pcode", _S),
                             ("new_pcode", _S), ("moved_on", _DATE)),
    "delivery_orders": _schema(("order_id", _L), ("order_shop", _S),
                               ("order_name", _S), ("order_date", _S)),
    "delivery_receipts": _schema(("order_id", _L), ("order_receipt_id", _I),
                                 ("item_group", _S), ("delivery_date", _S)),
}

# Columns each source guarantees to be filled; a null there is a bad row.
REQUIRED: dict[str, list[str]] = {
    "companies": ["co_cd", "co_name", "district"],
    "postal_codes": ["pcode"],
    "shops": ["shop_id", "area", "co_cd", "emp_nbr", "main_flg", "opened_on"],
    "reservations": ["reserve_id", "reserve_name", "reserve_date", "status",
                     "booked_at", "loaded_at"],
    "residents": ["resident_id", "name", "address", "sex", "registered_at"],
    "receipts": ["receipt_id", "cust_id", "shop_id", "seq", "price",
                 "issued_at", "loaded_at"],
    "price_history": ["item_id", "year", "item_name", "price_tax_ex"],
    "daily_visits": ["shop_id", "record_date"],
    "meter_readings": ["meter_id", "seq", "read_at"],
    "address_moves": ["resident_id", "pcode"],
    "delivery_orders": ["order_id", "order_shop", "order_name"],
    "delivery_receipts": ["order_id", "order_receipt_id", "item_group",
                          "delivery_date"],
}

# Columns that identify a row up to exact copies: two rows equal in these
# columns are equal in all columns. Operators that already sort by them can
# drop copies in passing (see ``sequence_window``).
COPY_KEYS: dict[str, list[str]] = {
    "reservations": ["reserve_id", "loaded_at"],
    "receipts": ["receipt_id"],
    "price_history": ["item_id", "year"],
    "daily_visits": ["shop_id", "record_date"],
    "meter_readings": ["meter_id", "seq"],
    "delivery_receipts": ["order_id", "order_receipt_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` under ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of exact copies of source ``name``.

    Grouping on all columns is a hash aggregation with partial (map-side)
    de-duplication; dropping duplicates on a key column instead would need
    ``first()`` of every other column, which Spark runs as a sort-based
    aggregation.
    """
    return df.distinct()


def load_distinct(spark: SparkSession, root: str, name: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Read source ``name`` with exact repeated rows counted once.

    With ``columns``, only those are read and de-duplicated: a narrower scan
    and shuffle. They must include the table's copy key, so that distinct
    rows of the source stay distinct.
    """
    df = load(spark, root, name)
    if columns:
        missing = set(COPY_KEYS.get(name, df.columns)) - set(columns)
        if missing:
            raise ValueError(f"columns of {name} must include {sorted(missing)}")
        df = df.select(*columns)
    return drop_copies(df, name)


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored columns differ from the declared ones."""
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise ValueError(
            f"schema mismatch for {name}: stored {stored.simpleString()}, "
            f"declared {declared.simpleString()}")
