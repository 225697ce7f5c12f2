"""Read the stored tables from a SQL dump of the web application's database.

Rows are parsed from INSERT statements with literal values and an optional column list. Names are
matched case-insensitively against the application's. DDL and session statements are skipped, and
timestamps are UTC. Passwords are dropped in the parsing task, before any row is written.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    explode_outer,
    from_json,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from forecourt.operators.joins import union_all
from forecourt.schema import APPLICATION_TABLES, TABLES, Table, application_name
from forecourt.sources.sql_statements import STRING, DumpRefused, read_statements
from forecourt.workspace import materialize

_NON_DATA_STATEMENT = r"(?i)^\s*+(?:\z|(?:CREATE|DROP|ALTER|USE|SET|LOCK|UNLOCK|START|BEGIN|COMMIT|SELECT)\b)"
_TABLE = r"(?:`?[\w$-]++`?\s*+\.)?`?(\w++)`?"
_INSERT = rf"(?i)^\s*+INSERT\s++INTO\s++{_TABLE}\s*+(?:\(([^()]*+)\))?\s*+VALUES"
_VALUE = rf"(?si:{STRING}|NULL|[+-]?[0-9.]++(?:e[+-]?[0-9]++)?)"
_ROW = rf"\(\s*+{_VALUE}(?:\s*+,\s*+{_VALUE})*+\s*+\)"
_ROWS = rf"^\s*+{_ROW}(?:\s*+,\s*+{_ROW})*+\s*+\z"

# Escape sequences that decode to something other than the character after the backslash.
_ESCAPES = {
    r"\0": "\0",
    r"\b": "\b",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\Z": "\x1a",
}

_REFUSED = "refused"
_FAULTS_NAMED = 5
# Keys compress so well that sizing partitions by shuffle bytes would give each task far too many.
_KEYS_PER_TASK = 250_000


def read_dump(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Parse the dump files at `path` into the eight typed tables. Orphan rows are kept.

    Raises `DumpRefused` listing files that contain an unparseable statement, DML other than a
    literal INSERT, or a row with a missing required value, a value of the wrong type or a
    duplicate key.
    """
    rows_df = materialize(
        _rows(_parse_inserts(read_statements(spark, path))), split_by="table_name"
    )
    table_dfs = {
        name: rows_df.where(col("table_name") == name) for name in (*TABLES, _REFUSED)
    }
    row_counts = dict(rows_df.groupBy("table_name").count().collect())
    error_dfs = [table_dfs[_REFUSED]]
    error_dfs += [
        _find_row_errors(table_dfs[name], table, row_counts.get(name, 0))
        for name, table in TABLES.items()
    ]
    distinct_errors_df = (
        union_all(error_dfs).select("file", "fault").distinct().orderBy("file", "fault")
    )
    if errors := distinct_errors_df.take(_FAULTS_NAMED):
        raise DumpRefused("; ".join(f"{file}: {error}" for file, error in errors))
    return {
        name: table_dfs[name]
        .selectExpr(*_cast_expressions(table).values())
        .toDF(*table.column_types)
        for name, table in TABLES.items()
    }


def application_columns(table: Table) -> list[str]:
    """Return the application's column names in declared order, with password after email."""
    columns = list(table.column_types)
    if "email" in columns:
        columns.insert(columns.index("email") + 1, "password")
    return [application_name(column) for column in columns]


def _parse_inserts(statements_df: DataFrame) -> DataFrame:
    """Parse each data statement's table, `body`, column positions (`places`) and error (`fault`)."""
    layouts = {
        APPLICATION_TABLES[name]: {
            "name": name,
            "declared": application_columns(table),
            "stored": [application_name(column) for column in table.column_types],
        }
        for name, table in TABLES.items()
    }
    layout_schema = "map<string, struct<name: string, declared: array<string>, stored: array<string>>>"
    layout_map = from_json(lit(json.dumps(layouts).lower()), layout_schema)
    header, columns = col("head"), col("columns")
    explicit_columns = regexp_extract_all(
        regexp_extract(header, _INSERT, 2), lit(r"[^\s,`]+"), 0
    )
    error = (
        when(header == "", "a statement is neither a plain insert nor about the schema")
        .when(col("table").isNull(), "an insert names an unknown table")
        .when(
            size(array_intersect(columns, "table.declared")) < size(columns),
            "an insert names an unknown or repeated column",
        )
        .when(
            ~col("body").rlike(_ROWS),
            "an insert holds something else than rows of literals",
        )
    )
    positions = transform(
        "table.stored", lambda name: array_position(columns, name).cast("int")
    )
    return (
        # The explode blocks predicate pushdown, which would strip the comments a second time.
        statements_df.withColumn("sql", explode(array("sql")))
        .where(~col("sql").rlike(_NON_DATA_STATEMENT))
        .withColumn("head", lower(regexp_extract("sql", _INSERT, 0)))
        .withColumn("body", substr("sql", length(header) + 1))
        .withColumn(
            "table", try_element_at(layout_map, regexp_extract(header, _INSERT, 1))
        )
        .withColumn(
            "columns",
            coalesce(
                when(size(explicit_columns) > 0, explicit_columns), "table.declared"
            ),
        )
        .withColumns({"fault": error, "places": positions, "width": size(columns)})
        .select(
            "file",
            col("table.name").alias("table_name"),
            "body",
            "places",
            "width",
            "fault",
        )
    )


def _rows(inserts_df: DataFrame) -> DataFrame:
    """Explode INSERTs into rows of `cells` in stored column order, plus one row per error."""
    row_literals = when(col("fault").isNull(), regexp_extract_all("body", lit(_ROW), 0))
    value_count_error = when(
        size("values") != col("width"), "a row has too few or too many values"
    )
    is_valid = col("fault").isNull()
    stored_values = transform("places", lambda position: get("values", position - 1))
    return (
        inserts_df.withColumn("row", explode_outer(row_literals))
        .withColumn("values", regexp_extract_all("row", lit(_VALUE), 0))
        .withColumn("fault", coalesce("fault", value_count_error))
        .select(
            "file",
            "fault",
            when(is_valid, transform(stored_values, _unquote_literal)).alias("cells"),
            when(is_valid, col("table_name")).otherwise(_REFUSED).alias("table_name"),
        )
    )


def _unquote_literal(literal: Column) -> Column:
    def unescape(segment: Column) -> Column:
        replaced = functools.reduce(
            lambda text, pair: replace(text, *map(lit, pair)), _ESCAPES.items(), segment
        )
        return regexp_replace(replaced, r"(?s)\\(.)|'(')", "$1$2")

    unquoted = substr(literal, lit(2), length(literal) - 2)
    # After splitting on escaped backslashes, every remaining backslash starts an escape sequence.
    unescaped = array_join(transform(split(unquoted, r"\\\\"), unescape), "\\")
    return (
        when(~literal.startswith("'"), when(upper(literal) != "NULL", literal))
        .when(literal.contains("\\"), unescaped)
        .otherwise(replace(unquoted, lit("''"), lit("'")))
    )


def _cast_expressions(table: Table) -> dict[str, str]:
    """Build a SQL expression per column that casts its `cells` value, returning null on failure."""
    timezone_suffix = {"timestamp": " || 'Z'"}
    return {
        column: f"try_cast(get(cells, {position}){timezone_suffix.get(dtype, '')} AS {dtype})"
        for position, (column, dtype) in enumerate(table.column_types.items())
    }


def _find_row_errors(df: DataFrame, table: Table, row_count: int) -> DataFrame:
    name = APPLICATION_TABLES[table.name]
    cast_exprs = _cast_expressions(table)
    required = {field.name for field in table.stored_fields if field.required}
    when_clauses = (
        f"WHEN {expr} IS NULL AND ({column in required} OR get(cells, {position}) IS NOT NULL) "
        f"THEN 'a row of {name} has no valid {application_name(column)}'"
        for position, (column, expr) in enumerate(cast_exprs.items())
    )
    key_exprs = [f"{cast_exprs[column]} AS {column}" for column in table.key]
    validated_df = df.selectExpr(
        "file", f"CASE {' '.join(when_clauses)} END AS fault", *key_exprs
    )
    keys_df = validated_df.select("file", *table.key).dropna()
    keys_df = keys_df.repartition(row_count // _KEYS_PER_TASK + 1, *table.key)
    duplicate_keys_df = keys_df.groupBy(*table.key).count().where(col("count") > 1)
    duplicates_df = keys_df.join(
        duplicate_keys_df.hint("shuffle_hash"), list(table.key), "semi"
    )
    duplicates_df = duplicates_df.withColumn(
        "fault", lit(f"a row of {name} repeats a key")
    )
    return (
        validated_df.where(col("fault").isNotNull())
        .unionByName(duplicates_df)
        .select("file", "fault")
    )
