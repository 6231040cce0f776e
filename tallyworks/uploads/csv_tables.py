"""Load uploaded CSV files as tables. Files with the same name are unioned by column name across folders."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    lower,
    nullif,
    regexp_replace,
    row_number,
    when,
)

from tallyworks.functions.names import deduplicate_names, quoted
from tallyworks.functions.typing_rules import narrowest_type
from tallyworks.operators.joins import lookup_join, union_by_name
from tallyworks.session import computed_once
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.uploads.csv_records import split_uploads

PROBLEMS_FOLDER = "load-problems"

UPLOAD_TYPES = ("boolean", "bigint", "double", "date")


def table_name(file_name: Column) -> Column:
    """A file's name without its ending as a lower-case SQL identifier: ``2024 Sales.csv`` gives ``t_2024_sales``."""
    sanitized_stem = regexp_replace(
        regexp_replace(file_name, r"\.[^.]*\z", ""), "[^A-Za-z0-9_]+", "_"
    )
    name = regexp_replace(lower(btrim(sanitized_stem, lit("_"))), "^(?=[0-9])", "t_")
    return when(name == "", "table").otherwise(name)


@dataclass
class UploadedTables:
    """Tables derived from a DataFrame of uploads. Files are parsed once, on first access."""

    uploads: DataFrame

    @computed_once
    def _files(self) -> DataFrame:
        files = self.uploads.filter(col("file_name").rlike(r"(?i)\.csv\z"))
        return files.withColumn("table_name", table_name(col("file_name")))

    @computed_once
    def _replaced_files(self) -> DataFrame:
        """Return superseded files: all but the last by file name for each folder and table."""
        window = Window.partitionBy("folder", "table_name").orderBy(
            desc("file_name"), desc("file_id")
        )
        ranked = self._files.select(
            "file_id", "table_name", row_number().over(window).alias("place")
        )
        return materialize(ranked.filter("place > 1").drop("place"))

    @computed_once
    def _records(self) -> DataFrame:
        """Return one row per file (``record_no`` 0) and per record, with any rejection reason in ``problem``."""
        current_files = lookup_join(
            self._files, self._replaced_files.select("file_id"), "file_id", "anti"
        )
        parsed = split_uploads(current_files, ["file_id", "table_name"])
        file_error_sql = """
            CASE WHEN problem IS NOT NULL THEN problem
                 WHEN array_contains(header, '') THEN 'empty column name'
                 WHEN size(array_distinct(header)) < size(header) THEN 'repeated column name'
            END"""
        record_error_sql = """
            CASE WHEN record_no = 0 THEN problem
                 WHEN size(fields) < size(header) THEN 'too few fields'
                 WHEN size(fields) > size(header) THEN 'too many fields'
            END"""
        validated = (
            parsed.withColumn("problem", expr(file_error_sql))
            .filter("record_no = 0 OR problem IS NULL")
            .withColumn("problem", expr(record_error_sql))
        )
        return materialize(validated, partition_by="table_name")

    @computed_once
    def _inferred(self) -> DataFrame:
        accepted = self._records.filter("problem IS NULL")
        row_counts = accepted.groupBy("table_name").agg(
            expr("count_if(record_no > 0) AS row_count")
        )
        return (
            accepted.selectExpr(
                "table_name", "fields", "posexplode(header) AS (position, column_name)"
            )
            .withColumn("value", expr("nullif(fields[position], '')"))
            .groupBy("table_name", "column_name")
            .agg(
                narrowest_type(col("value"), UPLOAD_TYPES).alias("inferred_type"),
                expr("count(value) AS value_count"),
                expr(
                    "mode(IF(fields IS NULL, position, NULL), true) AS usual_position"
                ),
            )
            .join(row_counts, "table_name")
        )

    @computed_once
    def schemas(self) -> dict[str, dict[str, str]]:
        """Map each table to its source column names and inferred types, ordered by most common column position."""
        columns = self._inferred.select(
            "table_name", "usual_position", "column_name", "inferred_type"
        ).collect()
        schemas: dict[str, dict[str, str]] = {}
        for table, _, name, dtype in sorted(columns):
            schemas.setdefault(table, {})[name] = dtype
        return schemas

    def column_types(self) -> DataFrame:
        """Return each column's type, inferred from all values in all files, with its non-null and null counts."""
        return self._inferred.selectExpr(
            "table_name",
            "column_name",
            "inferred_type",
            "value_count",
            "row_count - value_count AS null_count",
        )

    def stored_names(self, table: str) -> dict[str, str]:
        """Map source column names to Spark column names, numbering those that differ only in case."""
        return dict(zip(self.schemas[table], deduplicate_names(self.schemas[table])))

    @computed_once
    def texts(self) -> dict[str, DataFrame]:
        """Return each table's accepted records as strings. Empty fields and columns missing from a file are null."""
        accepted = self._records.filter("record_no > 0 AND problem IS NULL")
        return {
            table: accepted.filter(col("table_name") == table).select(
                *(
                    nullif(
                        get("fields", array_position("header", name) - 1), lit("")
                    ).alias(stored_name)
                    for name, stored_name in self.stored_names(table).items()
                )
            )
            for table in self.schemas
        }

    def typed(self, table: str) -> DataFrame:
        """Return a table's accepted records cast to the inferred types."""
        return cast_in_order(self.texts[table], list(self.schemas[table].values()))

    def uniqueness_within_files(
        self, column_names: Collection[str]
    ) -> dict[tuple[str, str], float]:
        """Return a 0-1 confidence score, per table and given column, that values are unique within each file.

        A key can be unique per file yet repeat across unioned files, such as the items in each branch's price list.
        The score compares the number of duplicate pairs within files with the number expected by chance.
        """
        cells = (
            self._records.filter("record_no > 0 AND problem IS NULL")
            .selectExpr(
                "table_name",
                "file_id",
                "inline(arrays_zip(header, fields)) AS (name, value)",
            )
            .filter(col("name").isin(*column_names) & (col("value") != ""))
        )
        levels = {
            "equal_inside": ["file_id", "value"],
            "inside": ["file_id"],
            "equal": ["value"],
            "any_two": [],
        }
        grouping_sets = [["table_name", "name", *level] for level in levels.values()]
        pair_counts = cells.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            grouping_id().alias("level"), expr("count(*) * (count(*) - 1D) AS pairs")
        )
        totals = [
            expr(f"sum(IF(level = {level_id}, pairs, 0)) AS {name}")
            for level_id, name in enumerate(levels)
        ]
        expected_sql = "try_divide(inside * equal, any_two)"
        scores = (
            pair_counts.groupBy("table_name", "name")
            .agg(*totals)
            .selectExpr(
                "table_name",
                "name",
                f"greatest(({expected_sql} - equal_inside) / ({expected_sql} + 1), 0)",
            )
        )
        return {
            (table, self.stored_names(table)[name]): score
            for table, name, score in scores.collect()
        }

    def summary(self) -> DataFrame:
        """Return file, column, accepted row and rejected row counts for each table with a loaded file."""
        loaded = self._records.filter("record_no > 0 OR problem IS NULL")
        column_counts = (
            loaded.filter("record_no = 0")
            .selectExpr("table_name", "explode(header) AS column_name")
            .groupBy("table_name")
            .agg(expr("count(DISTINCT column_name) AS column_count"))
        )
        counts = loaded.groupBy("table_name").agg(
            expr("count_if(record_no = 0) AS file_count"),
            expr("count_if(record_no > 0 AND problem IS NULL) AS row_count"),
            expr("count(problem) AS rejected_rows"),
        )
        return counts.join(column_counts, "table_name").selectExpr(
            "table_name", "file_count", "column_count", "row_count", "rejected_rows"
        )

    def problems(self) -> DataFrame:
        """Return every skipped file (null ``record_no``) and rejected record, with its ``file_id`` and the reason."""
        rejected = self._records.filter("problem IS NOT NULL").selectExpr(
            "file_id",
            "table_name",
            "nullif(record_no, 0) AS record_no",
            "problem",
            "fields",
        )
        return union_by_name(
            [
                rejected,
                self._replaced_files.withColumn(
                    "problem", lit("replaced by another file")
                ),
            ]
        )


def cast_in_order(df: DataFrame, types: list[str]) -> DataFrame:
    """Cast columns to the given types by position."""
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in zip(names, types, strict=True)
        )
    )


def load_csv_uploads(uploads: DataFrame, output_dir: str) -> UploadedTables:
    """Create or replace one stored table and one view per table name.

    Skipped files and rejected records are written to the ``problems`` table under ``PROBLEMS_FOLDER``.
    """
    spark = uploads.sparkSession
    tables = UploadedTables(uploads)
    TableStore(spark, f"{output_dir}/{PROBLEMS_FOLDER}").write(
        replace={"problems": tables.problems()}
    )
    store = TableStore(spark, output_dir)
    store.write(replace={name: tables.typed(name) for name in tables.schemas})
    store.create_views()
    return tables
