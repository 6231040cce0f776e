"""Propose joins from column names and create views for the approved ones."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.functions.names import deduplicate_names, quoted
from tallyworks.operators.joins import join_many_to_many
from tallyworks.sources.store import Tables
from tallyworks.uploads.csv_tables import UploadedTables, cast_in_order

SAME_NAME = "same column name"
CHILD_TO_PRIMARY = "child key to primary key"
PRIMARY_TO_CHILD = "primary key to child key"


class Relationship(NamedTuple):
    """A candidate join between columns of two tables."""

    source_table: str
    source_column: str
    target_table: str
    target_column: str

    @property
    def ends(self) -> tuple[tuple[str, str], tuple[str, str]]:
        """The ``(table, column)`` pairs of the source and target."""
        return (self.source_table, self.source_column), (
            self.target_table,
            self.target_column,
        )

    @property
    def reason(self) -> str | None:
        """The column naming rule that suggests this join, or ``None`` if no rule matches."""
        if self.source_column == self.target_column:
            return SAME_NAME
        if self.target_column == "id" and self.source_column.endswith("_id"):
            return CHILD_TO_PRIMARY
        if self.source_column == "id" and self.target_column.endswith("_id"):
            return PRIMARY_TO_CHILD
        return None


def propose_relationships(columns: Mapping[str, Iterable[str]]) -> list[Relationship]:
    """Propose relationships between tables from their column names alone, without reading any rows."""
    column_groups = defaultdict(list)
    for table in sorted(columns):
        for name in columns[table]:
            column_groups["id" if name.endswith("_id") else name].append((table, name))
    candidates = (
        Relationship(*source, *target)
        for group in column_groups.values()
        for source, target in combinations(group, 2)
    )
    return sorted(
        rel for rel in candidates if rel.source_table != rel.target_table and rel.reason
    )


def view_names(
    relationships: list[Relationship], taken: Iterable[str] = ()
) -> dict[Relationship, str]:
    """Name each view ``view_<source>_<target>``, appending the join keys if two tables have multiple relationships."""
    base_names = [
        f"view_{rel.source_table}_{rel.target_table}" for rel in relationships
    ]
    name_counts = Counter(base_names)
    names = [
        (
            name
            if name_counts[name] == 1
            else re.sub(
                r"(?a)\W+", "_", f"{name}_on_{rel.source_column}_{rel.target_column}"
            )
        )
        for name, rel in zip(base_names, relationships)
    ]
    reserved = list(taken)
    return dict(
        zip(relationships, deduplicate_names(reserved + names)[len(reserved) :])
    )


def _prepare_join_sides(
    tables: Tables, relationship: Relationship
) -> tuple[DataFrame, DataFrame, str, str]:
    """Return both tables and their join keys, suffixing conflicting target columns with the target table's name."""
    source = tables[relationship.source_table]
    target = tables[relationship.target_table]
    source_names = {name.lower() for name in source.columns}
    target_names = [
        f"{name}_{relationship.target_table}" if name.lower() in source_names else name
        for name in target.columns
    ]
    rename_map = dict(
        zip(
            target.columns,
            deduplicate_names(source.columns + target_names)[len(source.columns) :],
        )
    )
    return (
        source,
        target.toDF(*rename_map.values()),
        relationship.source_column,
        rename_map[relationship.target_column],
    )


def create_view(tables: Tables, relationship: Relationship) -> str:
    """Create or replace a view that joins two tables, keeping all columns of both, and return its name."""
    name = view_names([relationship])[relationship]
    join_many_to_many(
        *_prepare_join_sides(tables, relationship)
    ).createOrReplaceTempView(quoted(name))
    return name


def resolve_column_names(
    uploads: UploadedTables, relationship: Relationship
) -> Relationship:
    """Return the relationship with its uploaded column names resolved to their Spark column names."""
    return relationship._replace(
        source_column=uploads.stored_names(relationship.source_table)[
            relationship.source_column
        ],
        target_column=uploads.stored_names(relationship.target_table)[
            relationship.target_column
        ],
    )


def create_upload_views(
    uploads: UploadedTables,
    approve: Callable[[Relationship], bool] = lambda proposal: True,
) -> dict[Relationship, str]:
    """Create or replace a view for each approved proposal and return the view names.

    Join keys are compared as raw strings, so ``007`` doesn't match ``7``. Columns are cast after the join.
    Views are evaluated lazily and distribute low-cardinality join keys across many tasks when queried.
    """
    names = view_names(propose_relationships(uploads.schemas), taken=uploads.schemas)
    approved = {proposal: name for proposal, name in names.items() if approve(proposal)}
    for proposal, name in approved.items():
        types = [
            *uploads.schemas[proposal.source_table].values(),
            *uploads.schemas[proposal.target_table].values(),
        ]
        joined = join_many_to_many(
            *_prepare_join_sides(uploads.texts, resolve_column_names(uploads, proposal))
        )
        cast_in_order(joined, types).createOrReplaceTempView(quoted(name))
    return approved
