"""Loading text records into typed tables: bad rows are set aside with a reason, good ones go in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner import schemas
from gleaner.session import materialize
from gleaner.tables import TableStore

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def typed(field: T.StructField) -> Column:
    """The record's text for ``field`` as a value of its type; NULL if the text doesn't fit it."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return value
    if isinstance(field.dataType, WHOLE_NUMBERS):  # a plain cast would cut '12.5' to 12
        value = F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), value)
    return value.try_cast(field.dataType)


def rejection(schema: T.StructType, required: list[str]) -> Column:
    """'missing_' or 'bad_' and the first column at fault, in the order of the schema; NULL for a good record."""
    checks = []
    for field in schema.fields:
        given = F.col(field.name)
        if field.name in required:
            checks.append(F.when(given.isNull(), F.lit(f"missing_{field.name}")))
        checks.append(F.when(given.isNotNull() & typed(field).isNull(), F.lit(f"bad_{field.name}")))
    return F.coalesce(*checks)


def append_checked(store: TableStore, name: str, records: DataFrame, batch_id: str) -> DataFrame:
    """Append the good ``records`` (all columns as text) to the table ``name``, the others to ``rejected_<name>``.

    Returns all records with ``accepted`` and ``reason``. Columns that the records lack are
    missing in each of them; other columns than the table's are ignored. Rejected records keep
    their text. Loading the same ``batch_id`` again replaces its rows, so a stopped load can be
    run again.
    """
    schema, required = schemas.TABLES[name], schemas.REQUIRED.get(name, [])
    given = [(F.col(f.name) if f.name in records.columns else F.lit(None)).cast("string").alias(f.name) for f in schema.fields]
    checked = records.select(*given).withColumn("reason", rejection(schema, required))
    checked = materialize(checked.withColumn("accepted", F.col("reason").isNull()), "checked-records")
    store.append(f"rejected_{name}", checked.filter("not accepted").drop("accepted"), batch_id)
    store.append(name, checked.filter("accepted").select(*(typed(f).alias(f.name) for f in schema.fields)), batch_id)
    return checked
