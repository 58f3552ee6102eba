"""Data profiling for raw tables: schemas, value distributions and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, RESCUED_DATA, Entity
from lodgehouse.functions.columns import quoted
from lodgehouse.functions.text import parse_json_object
from lodgehouse.operators.frames import create_small_df, union_all

# The JSON key under which some loaders repeat the file path; it is not a source column.
_PATH_MEMBER = "_file_path"


def build_schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column, with its ordinal position and type. No data is read."""
    loader_columns = (RESCUED_DATA, *AUDIT_COLUMNS)
    rows = [
        (table, column, ordinal, data_type, column in loader_columns)
        for table, df in tables.items()
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    name_fields_ddl = "table_name string, column_name string"
    schema = f"{name_fields_ddl}, ordinal int, data_type string, is_audit boolean"
    return create_small_df(next(iter(tables.values())).sparkSession, rows, schema)


def value_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count each string value per column, returning ``column_name``, ``value``, ``occurrences``.

    ``columns`` maps output labels to source columns. Every column gets a row for null, with zero
    occurrences if necessary, so that it appears even when the table is empty.
    """
    values_df = create_small_df(
        df.sparkSession,
        [(label, None, 0) for label in columns],
        "column_name string, value string, occurrences bigint",
    )
    if columns:
        aliased_cols = [
            F.col(quoted(name)).alias(label) for label, name in columns.items()
        ]
        unpivoted_df = df.unpivot([], aliased_cols, "column_name", "value")
        values_df = values_df.unionByName(
            unpivoted_df.withColumn("occurrences", F.lit(1))
        )
    return values_df.groupBy("column_name", "value").agg(
        F.sum("occurrences").alias("occurrences")
    )


def summarize_text_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return row, non-null, distinct and character counts per string column, to validate a load."""
    return (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(occurrences) AS total_rows"),
            F.expr("sum(if(value IS NULL, 0, occurrences)) AS filled_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("coalesce(sum(length(value) * occurrences), 0) AS total_chars"),
        )
    )


def profile_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Profile each raw field: nulls, cast failures, exact distinct count, max length and top value.

    The table is scanned once, and each distinct string is cast only once.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN try_cast(value AS {data_type}) IS NULL"
        for name, data_type in entity.fields.items()
    )
    cast_failed = F.expr(f"value IS NOT NULL AND CASE column_name {when_clauses} END")
    counts_df = value_counts(raw_df, {name: name for name in entity.fields}).withColumn(
        "fails", cast_failed
    )
    profile_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(occurrences) AS total_rows"),
        F.expr("sum(if(value IS NULL, occurrences, 0)) AS null_rows"),
        F.expr("sum(if(fails, occurrences, 0)) AS unparseable_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min(if(value IS NULL, NULL, struct(-occurrences AS negated, value))) AS top"
        ),
    )
    return profile_df.selectExpr(
        f"'{entity.name}' AS entity",
        "* EXCEPT (top)",
        "top.value AS top_value",
        "-top.negated AS top_count",
    )


def detect_schema_drift(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return row and file counts and first and last load times per entity and rescued column."""
    field_names = F.array_except(
        F.map_keys(parse_json_object(RESCUED_DATA)), F.lit([_PATH_MEMBER])
    )
    # Use explode_outer, because explode makes Spark parse the JSON again to filter on it.
    rescued_fields_df = union_all(
        df.filter(F.col(RESCUED_DATA).isNotNull()).select(
            F.lit(entity.name).alias("entity"),
            F.explode_outer(field_names).alias("field_name"),
            *AUDIT_COLUMNS,
        )
        for entity, df in raw_dfs.items()
    )
    return (
        rescued_fields_df.filter("field_name IS NOT NULL")
        .groupBy("entity", "field_name")
        .agg(
            F.count("*").alias("rescued_rows"),
            F.count_distinct("source_file").alias("files"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def extract_rescued_values(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per value in ``_rescued_data``, with its source file and raw record key."""
    rescued_values_df = union_all(
        df.filter(F.col(RESCUED_DATA).isNotNull()).select(
            F.lit(entity.name).alias("entity"),
            "source_file",
            F.col(entity.key).alias("record_key"),
            F.explode_outer(parse_json_object(RESCUED_DATA)).alias(
                "field_name", "field_value"
            ),
        )
        for entity, df in raw_dfs.items()
    )
    return rescued_values_df.filter("field_name IS NOT NULL")
