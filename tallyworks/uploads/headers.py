"""Detect headers in all-string files, where types can't distinguish a header from the first data record.

Detection compares sibling files: those with the same name and column count. A column name appears in the first record
of many siblings and rarely in later records, whereas a data value in the first record also recurs later in its column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize
from tallyworks.uploads.csv_tables import table_name

_SIBLING_KEY = ["table_name", "column_count"]
_CELL_KEY = [*_SIBLING_KEY, "position", "value"]

# Position 0 holds a hash of the whole record; its fields start at position 1.
_EXPLODE_CELLS_EXPR = (
    "posexplode(array_prepend(fields, sha2(to_json(fields), 256))) AS (position, value)"
)


def _count_first_record_occurrences(records: DataFrame) -> DataFrame:
    """Count occurrences of each first record and its cells.

    ``on_top`` counts the distinct files with the value in their first record; ``below`` counts later occurrences.
    """
    cells = records.selectExpr(
        "file_id", "digest", "record_no", *_SIBLING_KEY, _EXPLODE_CELLS_EXPR
    ).filter("value <> ''")
    cell_counts = cells.groupBy(*_CELL_KEY).agg(
        expr("count(DISTINCT IF(record_no = 1, digest, NULL)) AS on_top"),
        expr("count_if(record_no > 1) AS below"),
    )
    return lookup_join(
        cells.filter("record_no = 1"),
        materialize(cell_counts.filter("on_top > 0")),
        _CELL_KEY,
    )


def header_evidence(records: DataFrame, ambiguous_files: DataFrame) -> DataFrame:
    """Return ``is_header`` and ``is_sure`` flags for the first record of ``ambiguous_files`` and their siblings.

    In order of precedence, the first record is:

    1. Data if one of its cells occurs later in the same column at least as often as in first records, excluding
       duplicates of the whole record.
    2. A header if multiple distinct files start with it.
    3. Assumed to be data if the siblings agree on a header that shares no name with it, and a header otherwise.
    """
    all_records, ambiguous = (
        df.withColumn("table_name", table_name(col("file_name")))
        for df in (records, ambiguous_files)
    )
    siblings = lookup_join(
        all_records,
        materialize(ambiguous.select(*_SIBLING_KEY).distinct()),
        _SIBLING_KEY,
        "semi",
    )
    duplicates_expr = "max(IF(position = 0, below, NULL))"
    file_flags = materialize(
        _count_first_record_occurrences(siblings)
        .groupBy("file_id", *_SIBLING_KEY)
        .agg(
            expr(
                f"nvl(max(IF(position > 0, below - on_top, NULL)) >= {duplicates_expr}, false) AS recurs_below"
            ),
            expr("bool_or(position = 0 AND on_top > 1) AS opens_others"),
            expr("bool_or(on_top > 1) AS shares_a_name"),
        )
    )
    consensus = file_flags.groupBy(*_SIBLING_KEY).agg(
        expr("bool_or(opens_others AND NOT recurs_below) AS agreed")
    )
    return lookup_join(file_flags, consensus, _SIBLING_KEY).selectExpr(
        "file_id",
        "NOT recurs_below AND (shares_a_name OR NOT agreed) AS is_header",
        "recurs_below OR opens_others AS is_sure",
    )
