"""Read-only profiling and reconciliation reports for the serving layer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.gold.jobs import gold_table_exists, read_gold
from catalake.operators.combine import union_by_name
from catalake.outcomes import (
    JobResult,
    StepRejected,
    StepSkipped,
    create_report_df,
    run_steps_concurrently,
)
from catalake.serving.jobs import fact_table, get_serving_table
from catalake.serving.rules import conform_to_schema
from catalake.serving.schema import FACTS, SERVING_TABLES, ServingTable

_DIFF_COUNT_COLUMNS = ("equal_rows", "changed_rows", "missing_rows", "extra_rows")


def profile_columns(spark: SparkSession, serving_dir: str) -> DataFrame:
    """Return the constraints, row count and null count of each column in the twelve serving tables' files."""

    def profile_table(table: ServingTable) -> DataFrame:
        stored_table = get_serving_table(spark, serving_dir, table.name)
        df = spark.read.parquet(stored_table.path, recursiveFileLookup=True)
        internal_columns = stored_table.columns.keys() - table.stored_columns.keys()
        defaults = {
            name: str(value).lower() for name, value in table.defaults.items()
        } | {"inserted_at": "now"}

        def profile_column(name: str) -> Column:
            return F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(name in (table.key, *table.required)).alias("is_required"),
                F.lit(defaults.get(name)).cast("string").alias("default_value"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_count"),
            )

        column_profiles = F.array(
            *(
                profile_column(name)
                for name in df.columns
                if name not in internal_columns
            )
        )
        return df.agg(column_profiles.alias("lines")).select(F.inline("lines"))

    return union_by_name(map(profile_table, SERVING_TABLES.values()))


def compute_diff_counts(
    gold_df: DataFrame, fact_df: DataFrame, fact: ServingTable
) -> DataFrame:
    """Diff a gold table and its fact table on their shared columns and return a single row of counts.

    Rows are matched one to one: identical rows first, then rows with the same ``identity`` key, which count as changed.
    Unmatched rows are missing from or extra in the fact table. Comparison is null-safe; empty strings count as null.
    """
    columns = [name for name in fact.columns if name in gold_df.columns]
    combined_df = union_by_name(
        conform_to_schema(df, fact).select(*columns, F.lit(is_gold).alias("is_gold"))
        for df, is_gold in ((gold_df, True), (fact_df, False))
    )
    gold_count = F.col("wanted")
    fact_count = F.col("stored")
    equal_count = F.col("equal")
    matched_count = F.least(gold_count, fact_count)
    return (
        combined_df.groupBy(*columns)
        .agg(
            F.count_if("is_gold").alias("wanted"),
            F.count_if(~F.col("is_gold")).alias("stored"),
        )
        .withColumn("equal", matched_count)
        .groupBy(*fact.identity)
        .agg(*(F.sum(name).alias(name) for name in ("wanted", "stored", "equal")))
        .agg(
            *map(
                F.sum,
                (
                    equal_count,
                    matched_count - equal_count,
                    gold_count - matched_count,
                    fact_count - matched_count,
                ),
            )
        )
        .toDF(*_DIFF_COUNT_COLUMNS)
        .fillna(0)
    )


def reconcile_facts(spark: SparkSession, gold_dir: str, serving_dir: str) -> JobResult:
    """Compare each fact table with its gold table using :func:`compute_diff_counts`. Out-of-sync tables fail."""
    report_rows = []

    def reconcile_table(name: str) -> int:
        fact = FACTS[name]
        if not gold_table_exists(spark, gold_dir, fact.origin):
            raise StepSkipped(f"there is no gold table {fact.origin}")
        gold_df = read_gold(spark, gold_dir, fact.origin)
        fact_df = fact_table(spark, serving_dir, name).read()
        equal_count, *diff_counts = compute_diff_counts(gold_df, fact_df, fact).first()
        report_rows.append((name, equal_count, *diff_counts, not any(diff_counts)))
        if any(diff_counts):
            raise StepRejected(
                "{} rows changed, {} missing, {} extra".format(*diff_counts)
            )
        return equal_count

    outcomes = run_steps_concurrently(spark, FACTS, reconcile_table)
    schema = f"fact_table string, {', '.join(f'{name} bigint' for name in _DIFF_COUNT_COLUMNS)}, in_sync boolean"
    return JobResult(create_report_df(spark, sorted(report_rows), schema), outcomes)
