"""Export of the serving layer to a SQL database: DDL, bulk-load files and JDBC writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from catalake.outcomes import JobResult, build_job_result, run_steps_concurrently
from catalake.serving.jobs import get_serving_table
from catalake.serving.rules import enforce_constraints
from catalake.serving.schema import KPI_FACT, SERVING_TABLES, ServingTable
from catalake.sources.bulk import copy_to_database, export_csv

# Maps the Spark types in use to PostgreSQL types.
_SQL_TYPES = {
    "array<string>": "TEXT[]",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "string": "TEXT",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_statement(table: ServingTable) -> str:
    """Build the CREATE TABLE statement for a serving table, matching the column order of the exported files."""
    defaults = {**table.defaults, "inserted_at": "now()"}

    def build_column_ddl(name: str, data_type: str) -> str:
        sql_type = (
            f"VARCHAR({table.widths[name]})"
            if name in table.widths
            else _SQL_TYPES[data_type]
        )
        constraints = {
            "PRIMARY KEY": [table.key],
            "NOT NULL": table.required,
            "UNIQUE": table.unique,
        }
        default = [f"DEFAULT {defaults[name]}".upper()] if name in defaults else []
        return " ".join(
            [
                name,
                sql_type,
                *default,
                *(
                    constraint
                    for constraint, names in constraints.items()
                    if name in names
                ),
            ]
        )

    columns = ",\n".join(
        f"    {build_column_ddl(*column)}" for column in table.stored_columns.items()
    )
    return f"CREATE TABLE IF NOT EXISTS {table.name} (\n{columns}\n);"


def read_served(spark: SparkSession, serving_dir: str, name: str) -> DataFrame:
    """Read a dimension or fact table, selecting only the columns in its database schema."""
    return (
        get_serving_table(spark, serving_dir, name)
        .read()
        .select(*SERVING_TABLES[name].stored_columns)
    )


def export_tables(spark: SparkSession, serving_dir: str, export_dir: str) -> JobResult:
    """Export each serving table that satisfies its constraints as CSV, to a directory named after the table."""

    def export(name: str) -> int:
        df = read_served(spark, serving_dir, name)
        row_count = enforce_constraints(df, SERVING_TABLES[name])
        export_csv(df, f"{export_dir}/{name}")
        return row_count

    return build_job_result(
        spark, run_steps_concurrently(spark, SERVING_TABLES, export)
    )


def publish_tables(
    spark: SparkSession,
    serving_dir: str,
    url: str,
    properties: Mapping[str, str] | None = None,
) -> JobResult:
    """Overwrite each table's rows in the database at the JDBC ``url``, writing the KPI table last.

    Constraints are checked first, so a table is not truncated if the database would reject its new rows.
    """

    def publish(name: str) -> int:
        df = read_served(spark, serving_dir, name)
        row_count = enforce_constraints(df, SERVING_TABLES[name])
        copy_to_database(df, url, name, properties)
        return row_count

    detail_tables = [name for name in SERVING_TABLES if name != KPI_FACT.name]
    return build_job_result(
        spark,
        run_steps_concurrently(spark, detail_tables, publish)
        + run_steps_concurrently(spark, [KPI_FACT.name], publish),
    )
