"""Data onboarding jobs. Each runs on a folder containing the ``uploaded_files`` table or tables to profile for joins.

Without an ``output_dir``, job output is temporary and lasts only for the lifetime of the Spark application.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyworks.functions.names import quoted
from tallyworks.functions.numbers import decimals_to_doubles
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import open_tables
from tallyworks.uploads import (
    dialects,
    key_evidence,
    relationships,
    sql_console,
    workbooks,
)
from tallyworks.uploads.csv_tables import UploadedTables, load_csv_uploads
from tallyworks.uploads.files import open_uploads
from tallyworks.uploads.partner_tables import load_partner_exports
from tallyworks.uploads.relationships import Relationship

PARTNER_FILES = "partner_files"

RECEIPTS_TO_SALES = Relationship(
    "cash_receipts", "order_id", "sales_orders", "order_id"
)


def _select_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    tables = open_tables(spark, data_dir)
    return {name: tables[name] for name in names}


def csv_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV files into stored, typed tables and return a load summary for each table."""
    return load_csv_uploads(
        open_uploads(spark, data_dir), output_dir or scratch_path(spark, "uploads")
    ).summary()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the uploaded tables from all of its values."""
    return UploadedTables(open_uploads(spark, data_dir)).column_types()


def csv_load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files and records that a load rejects, with reasons, so they can be resubmitted."""
    return UploadedTables(open_uploads(spark, data_dir)).problems().drop("fields")


def csv_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter, quoting, header row and date format of each uploaded file."""
    return dialects.detect_layouts(open_uploads(spark, data_dir))


def delimited_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of all uploaded text files, parsing each file with its detected layout."""
    return dialects.read_cells(open_uploads(spark, data_dir))


def partner_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the layout of each trading partner export, reporting bad records and unresolved ambiguities."""
    return dialects.detect_layouts(open_uploads(spark, data_dir, PARTNER_FILES))


def partner_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of all partner exports, parsing each file and date column with its detected format."""
    return dialects.read_cells(open_uploads(spark, data_dir, PARTNER_FILES))


def partner_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform all partner exports into stored, typed tables and return each column's type and control totals."""
    exports = open_uploads(spark, data_dir, PARTNER_FILES)
    return load_partner_exports(
        exports, output_dir or scratch_path(spark, "partners")
    ).summary()


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of all uploaded workbooks in long format."""
    return workbooks.read_data_cells(open_uploads(spark, data_dir))


def workbook_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every sheet of the uploaded workbooks as cleaned CSV text and return each sheet's size."""
    store = workbooks.ingest_workbooks(
        open_uploads(spark, data_dir), output_dir or scratch_path(spark, "sheets")
    )
    return store["sheets"]


def upload_relationship_views(
    spark: SparkSession,
    data_dir: str,
    approve: Callable[[Relationship], bool] = lambda proposal: True,
) -> DataFrame:
    """Create a view for each approved join between the uploaded tables and return each view's row count."""
    uploads = UploadedTables(open_uploads(spark, data_dir))
    views = relationships.create_upload_views(uploads, approve)
    resolved = {
        proposal: relationships.resolve_column_names(uploads, proposal)
        for proposal in views
    }
    profiles = key_evidence.profile_relationships(
        spark, uploads.texts, list(resolved.values())
    )
    row_counts = {Relationship(*row[:4]): row.joined_rows for row in profiles.collect()}
    return literal_rows(
        spark,
        [
            (*proposal, proposal.reason, name, row_counts[resolved[proposal]])
            for proposal, name in views.items()
        ],
        f"{key_evidence.RELATIONSHIP_SCHEMA}, reason string, view_name string, joined_rows bigint",
    )


def upload_relationship_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the joins suggested by the uploads' column names by descending key score, to help decide which to approve."""
    uploads = UploadedTables(open_uploads(spark, data_dir))
    proposals = relationships.propose_relationships(uploads.schemas)
    resolved = [
        relationships.resolve_column_names(uploads, proposal) for proposal in proposals
    ]
    file_uniqueness = uploads.uniqueness_within_files(
        {name for proposal in proposals for _, name in proposal.ends}
    )
    scored = key_evidence.with_key_score(
        key_evidence.profile_relationships(spark, uploads.texts, resolved),
        file_uniqueness,
    )
    ranking = scored.select(
        *Relationship._fields,
        "shared_values",
        "joined_rows",
        "parent_table",
        "key_score",
    )
    return ranking.orderBy(desc("key_score"), *Relationship._fields)


def order_receipt_view(
    spark: SparkSession, data_dir: str, relationship: Relationship = RECEIPTS_TO_SALES
) -> DataFrame:
    """Create the join view for a relationship (receipts to sales lines by default) and return its rows."""
    view_name = relationships.create_view(open_tables(spark, data_dir), relationship)
    return decimals_to_doubles(spark.table(quoted(view_name)))


def join_key_evidence(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Profile the uniqueness and value overlap of each string column shared by two tables."""
    sources = _select_tables(spark, data_dir, tables)
    return key_evidence.profile_relationships(
        spark, sources, key_evidence.shared_text_columns(sources)
    ).selectExpr(
        "source_table",
        "target_table",
        "source_column AS column_name",
        "source_distinct",
        "target_distinct",
        "shared_values",
        "source_unique",
        "target_unique",
        "source_containment",
        "target_containment",
    )


def approx_key_overlap(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Estimate the value overlap of string columns shared by two tables, as a cheap way to screen join proposals."""
    sources = _select_tables(spark, data_dir, tables)
    return key_evidence.estimate_overlap(
        spark, sources, key_evidence.shared_text_columns(sources)
    ).selectExpr(
        "source_table",
        "target_table",
        "source_column AS column_name",
        "union_estimate",
        "jaccard_estimate",
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] | None = None,
    approve: Callable[[Relationship], bool] = lambda proposal: True,
    output_dir: str | None = None,
) -> DataFrame:
    """Run named SQL statements on the uploaded tables and approved views, exporting each result or recording its error.

    If ``statements`` is omitted, find the duplicate rows in each table, a common first check on new uploads.
    """
    uploads = UploadedTables(open_uploads(spark, data_dir))
    for table in uploads.schemas:
        uploads.typed(table).createOrReplaceTempView(quoted(table))
    relationships.create_upload_views(uploads, approve)
    if statements is None:
        statements = {
            f"repeats_in_{table}": f"SELECT *, count(*) AS copies FROM {quoted(table)} GROUP BY ALL HAVING count(*) > 1"
            for table in uploads.schemas
        }
    return sql_console.run_script(
        TableStore(spark, output_dir or scratch_path(spark, "exports")), statements
    )
