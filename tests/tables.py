"""Writing small hand-written source tables."""

from decimal import Decimal

from regsync.sources.schemas import EXCHANGE_SCHEMAS, SCHEMAS


def write_tables(spark, root, tables: dict[str, list[dict]]) -> str:
    """Write ``tables`` (rows as dicts, missing columns null) under ``root``; returns ``root`` as text."""
    for name, rows in tables.items():
        schema = (SCHEMAS | EXCHANGE_SCHEMAS)[name]
        values = [tuple(_typed(row.get(f.name), f.dataType.typeName()) for f in schema) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _typed(value, kind):
    return Decimal(str(value)) if kind == "decimal" and value is not None else value
