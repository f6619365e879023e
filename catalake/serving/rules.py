"""Schema conformance and constraint validation for the serving tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.text import empty_to_null
from catalake.outcomes import StepRejected
from catalake.serving.schema import ServingTable

# (column name, constraint type), where the type is 'width', 'required' or 'unique'.
Constraint = tuple[str, str]


def with_defaults(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Add any table columns missing from ``rows``, filled with their default, or null if they have none."""
    missing_columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in rows.columns
    }
    return rows.withColumns(
        {
            name: F.lit(table.defaults.get(name)).cast(data_type)
            for name, data_type in missing_columns.items()
        }
    )


def conform_to_schema(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Select and cast the table's columns, matched by trimmed, lowercased name, and drop all others.

    Empty strings become null, as they would in a bulk load, and missing columns get their defaults.
    """
    rows = with_defaults(
        rows.toDF(*(name.strip().lower() for name in rows.columns)), table
    )

    def cast_column(name: str, data_type: str) -> Column:
        value = F.col(name).cast(data_type)
        return (empty_to_null(value) if data_type == "string" else value).alias(name)

    return rows.select(
        *(cast_column(name, data_type) for name, data_type in table.columns.items())
    )


def count_violations(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Count constraint violations in a single pass, returning one row per column and constraint."""
    violation_structs = (
        _build_violation_struct(table, constraint, violations=count)
        for constraint, count in _violation_counts(table).items()
    )
    return rows.agg(F.array(*violation_structs).alias("findings")).select(
        F.inline("findings")
    )


def enforce_constraints(rows: DataFrame, table: ServingTable) -> int:
    """Return the row count, or raise :class:`StepRejected` if any row violates a table constraint."""
    count_exprs = _violation_counts(table)
    row_count, *violations = rows.agg(F.count("*"), *count_exprs.values()).first()
    if any(violations):
        constraint_counts = zip(count_exprs, violations, strict=True)
        raise StepRejected(
            ", ".join(
                f"{count} rows break {name} {kind}"
                for (name, kind), count in constraint_counts
                if count
            )
        )
    return row_count


def refused_values(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Return each value that violates a width or required constraint, with its row count."""
    violation_structs = (
        F.when(
            is_violated,
            _build_violation_struct(
                table, constraint, value=F.col(constraint[0]).cast("string")
            ),
        )
        for constraint, is_violated in _row_violation_conditions(table).items()
    )
    violations_df = rows.select(F.inline(F.array_compact(F.array(*violation_structs))))
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("row_count")
    )


def _row_violation_conditions(table: ServingTable) -> dict[Constraint, Column]:
    """Map each row-level constraint to a predicate that is true when a row violates it."""
    too_long = {
        (name, "width"): F.length(name) > width for name, width in table.widths.items()
    }
    missing_required = {
        (name, "required"): empty_to_null(F.col(name).cast("string")).isNull()
        for name in table.required
    }
    return too_long | missing_required


def _violation_counts(table: ServingTable) -> dict[Constraint, Column]:
    row_level_counts = {
        constraint: F.count_if(is_violated)
        for constraint, is_violated in _row_violation_conditions(table).items()
    }
    return row_level_counts | {
        (name, "unique"): F.count(name) - F.count_distinct(name)
        for name in table.unique
    }


def _build_violation_struct(
    table: ServingTable, constraint: Constraint, **details: Column
) -> Column:
    labels = {
        "table_name": F.lit(table.origin),
        "column_name": F.lit(constraint[0]),
        "rule": F.lit(constraint[1]),
    }
    return F.struct(*(value.alias(name) for name, value in (labels | details).items()))
