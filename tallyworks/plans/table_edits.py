"""Atomic appends and deletes on stored tables. An interrupted operation leaves the table unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, get, trim, when
from pyspark.sql.types import DateType, StructField

from tallyworks.functions.names import column
from tallyworks.functions.text import parse_iso_date
from tallyworks.operators.joins import semi_join_keys, lookup_join
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Batch, TableStore


def _parse_field(value: Column, field: StructField) -> Column:
    return (
        parse_iso_date(value)
        if isinstance(field.dataType, DateType)
        else value.try_cast(field.dataType)
    )


def append_text_rows(
    store: TableStore, table: str, df: DataFrame, batch: Batch | None = None
) -> None:
    """Append rows given as string arrays in the table's column order, trimming and casting values to its schema.

    A row with the wrong number of values, or with one that can't be cast, goes to ``<table>_rejected`` with the reason.
    Passing a ``batch`` makes the append idempotent.
    """
    fields = store[table].schema.fields
    trimmed_values = [trim(get("values", index)) for index in range(len(fields))]
    rejection_reason = coalesce(
        when(
            ~array_size("values").eqNullSafe(len(fields)),
            f"expected {len(fields)} values",
        ),
        *(
            when(
                value.isNotNull() & _parse_field(value, field).isNull(),
                f"{field.name} can't be cast",
            )
            for value, field in zip(trimmed_values, fields)
        ),
    )
    validated_df = df.toDF("values").withColumn("reason", rejection_reason)
    valid_df = validated_df.filter("reason IS NULL").select(
        *(
            _parse_field(value, field).alias(field.name)
            for value, field in zip(trimmed_values, fields)
        )
    )
    store.write(
        append={
            table: valid_df,
            f"{table}_rejected": validated_df.filter("reason IS NOT NULL"),
        },
        batch=batch,
    )


def delete_keys(store: TableStore, table: str, key: str, keys_df: DataFrame) -> None:
    """Delete every row whose ``key`` appears in the single-column ``keys_df``. Null keys never match.

    A semi-join on the key column finds the files containing matching rows, and only those files are rewritten.
    """
    distinct_keys_df = materialize(keys_df.toDF(key).distinct())
    affected_files = store.files_with(
        table, key, lambda df: semi_join_keys(df, distinct_keys_df)
    )
    columns = list(map(column, store[table].columns))
    store.rewrite_files(
        table,
        affected_files,
        lambda df: lookup_join(df, distinct_keys_df, key, "anti").select(columns),
    )
