"""Export tables to a database through bulk-load CSV files or JDBC."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from catalake.functions.text import empty_to_null
from catalake.sources import files
from catalake.sources.schemas import Columns, to_ddl

_TIME_FORMATS = {
    "timestamp": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestamp_ntz": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The dialect expected by ``COPY ... (FORMAT csv)``: no header, doubled quotes and no whitespace trimming.
_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIME_FORMATS["timestamp"],
    "timestampNTZFormat": _TIME_FORMATS["timestamp_ntz"],
}


def array_literal(items: Column) -> Column:
    """Format a string array as a database array literal, such as ``{"a","b"}``."""

    def quote_item(item: Column) -> Column:
        return F.concat(
            F.lit('"'), F.regexp_replace(item, r'(["\\])', r"\\$1"), F.lit('"')
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(items, quote_item), ",", "NULL"),
        F.lit("}"),
    )


def export_csv(df: DataFrame, path: str) -> Columns:
    """Overwrite ``path`` with one CSV file per task and return the exported schema.

    Arrays become array literals; nulls and empty strings both become empty fields. All other strings are quoted
    so they cannot be mistaken for a byte order mark or an end-of-data marker.
    """

    def format_field(name: str, data_type: str) -> Column:
        value = F.col(name)
        if data_type == "string":
            text = F.concat(
                F.lit('"'),
                F.replace(empty_to_null(value), F.lit('"'), F.lit('""')),
                F.lit('"'),
            )
        elif data_type in _TIME_FORMATS:
            text = F.date_format(value, _TIME_FORMATS[data_type])
        else:
            text = value.cast("string")
        return F.coalesce(text, F.lit(""))

    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    export_df = df.withColumns(
        {name: array_literal(F.col(name)) for name in array_columns}
    )
    # Format lines manually: Spark's CSV quoting is all or nothing and would turn nulls into empty strings.
    lines_df = export_df.select(
        F.concat_ws(",", *starmap(format_field, export_df.dtypes))
    )
    lines_df.write.mode("overwrite").text(path, lineSep="\n")
    for name in files.data_files(df.sparkSession, path):
        files.put_in_place(
            df.sparkSession, f"{path}/{name}", f"{path}/{name.replace('.txt', '.csv')}"
        )
    return dict(export_df.dtypes)


def read_csv_export(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a CSV export using the same dialect as a database bulk load."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def copy_to_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Truncate a database table and insert ``df`` using at most ``max_connections`` JDBC connections.

    The table definition is preserved. Each connection commits independently, so readers can see a partially
    loaded table. For an atomic load, import the output of :func:`export_csv` in one transaction instead.
    """
    writer = df.write.options(truncate=True, numPartitions=max_connections)
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
