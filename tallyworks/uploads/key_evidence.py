"""Profile candidate join keys without running the joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    zeroifnull,
)

from tallyworks.functions.sketches import SKETCH_LOG_SIZE, theta_sketch
from tallyworks.functions.text import comparable_text
from tallyworks.operators.joins import combine_summaries, union_by_name
from tallyworks.sources.literals import literal_rows
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Tables
from tallyworks.uploads.relationships import (
    SAME_NAME,
    Relationship,
    propose_relationships,
)

RELATIONSHIP_SCHEMA = "source_table string, source_column string, target_table string, target_column string"


def shared_text_columns(tables: Tables) -> list[Relationship]:
    """Return a relationship for each string column name shared by two tables."""
    string_columns = {
        table: [name for name, dtype in df.dtypes if dtype == "string"]
        for table, df in tables.items()
    }
    return [
        proposal
        for proposal in propose_relationships(string_columns)
        if proposal.reason == SAME_NAME
    ]


class _ColumnIndex:
    """Assigns an ID to each join column so it is read only once, even if several relationships use it."""

    def __init__(
        self, spark: SparkSession, tables: Tables, relationships: Sequence[Relationship]
    ):
        columns = sorted({column for rel in relationships for column in rel.ends})
        column_ids = {column: column_id for column_id, column in enumerate(columns)}
        self.ends = [
            tuple(column_ids[column] for column in rel.ends) for rel in relationships
        ]
        self.listed = literal_rows(
            spark,
            [(*rel, *id_pair) for rel, id_pair in zip(relationships, self.ends)],
            f"{RELATIONSHIP_SCHEMA}, source int, target int",
        )
        self.values: dict[str, dict[int, Column]] = {}
        for (table, name), column_id in column_ids.items():
            self.values.setdefault(table, {})[column_id] = comparable_text(
                tables[table].schema[name]
            )


def profile_relationships(
    spark: SparkSession, tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Compute distinct and shared value counts, uniqueness, containment and join row count for each relationship.

    Values are first counted per column, then expanded only to the related column pairs that contain them. Pairing a
    column with itself yields that column's totals. Nulls are ignored.
    """
    column_index = _ColumnIndex(spark, tables, relationships)
    unpivoted_tables = [
        tables[table].select(
            explode(map_from_arrays(lit(list(columns)), array(*columns.values())))
        )
        for table, columns in column_index.values.items()
    ]
    is_related = concat_ws("-", "source", "target").isin(
        [f"{source}-{target}" for source, target in column_index.ends]
    )
    pair_stats = materialize(
        union_by_name(
            unpivoted_tables or [literal_rows(spark, [], "number int, value string")]
        )
        .toDF("number", "value")
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(expr("count(*) AS copies"))
        .groupBy("value")
        .agg(expr("collect_list(struct(number, copies)) AS tallies"))
        .selectExpr("tallies", "inline(tallies) AS (source, in_source)")
        .selectExpr("source", "in_source", "inline(tallies) AS (target, in_target)")
        .filter(expr("source = target") | is_related)
        .groupBy("source", "target")
        .agg(
            expr("count(*) AS shared_values"),
            expr("sum(in_source) AS filled"),
            expr("sum(CAST(in_source AS DECIMAL(19,0)) * in_target) AS joined_rows"),
        )
    )

    def get_column_totals(side: str) -> DataFrame:
        self_pairs = pair_stats.filter("source = target")
        return self_pairs.selectExpr(
            side, f"shared_values AS {side}_distinct", f"filled AS {side}_values"
        )

    return (
        column_index.listed.join(get_column_totals("source"), "source", "left")
        .join(get_column_totals("target"), "target", "left")
        .join(pair_stats.drop("filled"), ["source", "target"], "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (source, target, joined_rows)",
            "source_values = source_distinct AS source_unique",
            "target_values = target_distinct AS target_unique",
            "try_divide(shared_values, source_distinct) AS source_containment",
            "try_divide(shared_values, target_distinct) AS target_containment",
            "try_cast(joined_rows AS BIGINT) AS joined_rows",
        )
    )


def with_key_score(
    profiles: DataFrame,
    per_file_uniqueness: Mapping[tuple[str, str], float] | None = None,
) -> DataFrame:
    """Add a ``key_score`` from 0 to 1 and the inferred ``parent_table`` to profiled relationships.

    A valid foreign key scores 1: the parent's values are unique and include all child values. Duplicates in the parent
    and orphans in the child lower the score gradually, so a few dirty rows don't hide a real key. For a table unioned
    from several files, ``per_file_uniqueness`` can raise the uniqueness of a column whose values repeat only across files.
    """
    overrides = {
        f"{table}.{name}": score
        for (table, name), score in (per_file_uniqueness or {}).items()
    }
    override_map = map_from_arrays(
        lit(["", *overrides]), lit([0.0, *overrides.values()])
    )

    def score_foreign_key(parent: str, child: str) -> Column:
        table_uniqueness = expr(f"try_divide({parent}_distinct, {parent}_values)")
        uniqueness = greatest(
            table_uniqueness,
            override_map[concat_ws(".", f"{parent}_table", f"{parent}_column")],
        )
        return zeroifnull(uniqueness * col(f"{child}_containment"))

    scores = {
        "source_score": score_foreign_key("source", "target"),
        "target_score": score_foreign_key("target", "source"),
    }
    return profiles.withColumns(scores).selectExpr(
        *profiles.columns,
        "IF(shared_values = 0, NULL, IF(source_score >= target_score, source_table, target_table)) AS parent_table",
        "greatest(source_score, target_score) AS key_score",
    )


def estimate_overlap(
    spark: SparkSession, tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Estimate the union cardinality and Jaccard similarity of each relationship's two value sets.

    Each table is scanned once into fixed-size theta sketches, so no raw values are shuffled.
    """
    if not relationships:
        return literal_rows(
            spark,
            [],
            f"{RELATIONSHIP_SCHEMA}, union_estimate bigint, jaccard_estimate double",
        )
    column_index = _ColumnIndex(spark, tables, relationships)
    table_sketches = (
        tables[table].agg(
            *(
                theta_sketch(column).alias(f"sketch_{column_id}")
                for column_id, column in columns.items()
            )
        )
        for table, columns in column_index.values.items()
    )
    sketch_args = "sketches[source], sketches[target]"
    return (
        column_index.listed.withColumn(
            "sketches",
            combine_summaries(*table_sketches).selectExpr("array(*)").scalar(),
        )
        .withColumn(
            "union_estimate",
            expr(
                f"theta_sketch_estimate(theta_union({sketch_args}, {SKETCH_LOG_SIZE}))"
            ),
        )
        .withColumn(
            "shared", expr(f"theta_sketch_estimate(theta_intersection({sketch_args}))")
        )
        .selectExpr(
            *Relationship._fields,
            "union_estimate",
            "least(coalesce(try_divide(shared, union_estimate), 0), 1) AS jaccard_estimate",
        )
    )
