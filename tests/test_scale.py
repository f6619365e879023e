"""Tests for query plan properties that matter at scale: scan pruning, shuffle volume and data skew."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.analytics import explore, trends
from catalake.gold import kpis, models, papers, repos
from catalake.operators import ordering
from catalake.operators.combine import lookup_join
from catalake.operators.partitioning import ensure_parallelism
from catalake.silver.jobs import load_daily_partitions
from catalake.silver.listings import SILVER_TABLES, MODELS, REPOS
from catalake.sources.schemas import record_columns
from catalake.sources.scratch import materialize
from tests.samples import RECORD_BUILDERS, day

NUM_ROWS = 60_000
NUM_TASKS = 8


def get_executed_operators(df: DataFrame) -> list:
    """Execute the DataFrame and return the operators in its final physical plan."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.toArrow()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_shuffle_row_counts(df: DataFrame, partitioning: str = "") -> list[int]:
    """Return the number of rows written by each shuffle, optionally filtered by partitioning type."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_operators(df)
        if node.nodeName() == "Exchange"
        and partitioning in node.outputPartitioning().toString()
    ]


def generate_records_df(spark, source, **column_exprs):
    """Generate valid records, overriding defaults with ``column_exprs`` (SQL expressions over the row number ``id``)."""
    defaults = RECORD_BUILDERS[source](0)
    columns = {name: F.lit(defaults.get(name)) for name in record_columns(source)}
    columns |= {
        name: F.expr(sql) for name, sql in {"record_id": "id", **column_exprs}.items()
    }
    typed_columns = (
        columns[name].cast(data_type).alias(name)
        for name, data_type in record_columns(source).items()
    )
    return materialize(
        spark.range(NUM_ROWS, numPartitions=NUM_TASKS).select(*typed_columns)
    )


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    """Write and return skewed silver tables where at least a third of rows share a score, owner, pipeline tag and author."""
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    skewed_expr = "1000000 + if(id % 3 = 0, 30000, id)"
    column_exprs = {
        "repos": {
            "repo_id": "id",
            "stars": skewed_expr,
            "owner_login": skewed_expr,
            "owner_type": "'Organization'",
        },
        "models": {
            "model_id": "id",
            "downloads": skewed_expr,
            "pipeline_tag": "id % 3",
        },
        "papers": {"paper_id": "id", "primary_category": "id % 4"},
    }
    for source, silver_table in SILVER_TABLES.items():
        load_daily_partitions(
            generate_records_df(spark, source, **column_exprs[source]),
            silver_table,
            silver_dir,
            [day(1)],
        )
    return {
        source: silver_table.read(spark, silver_dir)
        for source, silver_table in SILVER_TABLES.items()
    }


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs: disable auto-broadcast and lower the single-partition sort and partition size thresholds."""
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 1000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.mark.parametrize("source", SILVER_TABLES)
def test_duplicate_keys_are_dropped_before_shuffle(spark, source):
    assert (
        max(
            get_shuffle_row_counts(
                SILVER_TABLES[source].build(generate_records_df(spark, source))
            )
        )
        <= NUM_TASKS
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_key_across_tasks(spark, as_if_large, how):
    skewed_df = spark.range(NUM_ROWS, numPartitions=NUM_TASKS).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        .groupBy("key", "count")
        .max("payload")
    )
    assert any(
        "skew=true" in node.nodeName() for node in get_executed_operators(joined_df)
    )


@pytest.mark.parametrize(
    ("source", "build"),
    [
        ("repos", repos.top_repos),
        ("repos", repos.engagement_ranks),
        ("models", models.download_quartiles),
        ("models", models.author_leaderboard),
    ],
)
def test_global_ranking_shuffles_only_aggregates_to_single_partition(
    silver, as_if_large, source, build
):
    assert (
        max(get_shuffle_row_counts(build(silver[source]), "SinglePartition"), default=0)
        < NUM_ROWS / 10
    )


def test_skewed_author_shuffles_at_most_one_row_per_task(silver):
    assert (
        max(get_shuffle_row_counts(papers.author_categories(silver["papers"])))
        <= NUM_TASKS
    )


def test_top_model_ranking_avoids_shuffling_all_tied_rows(spark):
    assert (
        max(
            get_shuffle_row_counts(
                explore.get_top_models_by_task(generate_records_df(spark, "models"))
            )
        )
        <= NUM_TASKS
    )


def test_gold_scan_uses_column_pruning_and_predicate_pushdown(silver):
    [scan] = [
        node
        for node in get_executed_operators(repos.org_leaderboard(silver["repos"]))
        if "Scan parquet" in node.nodeName()
    ]
    assert set(scan.requiredSchema().fieldNames()) == {
        "owner_login",
        "owner_type",
        "stars",
        "forks",
        "is_high_quality",
    }
    assert "EqualTo(is_high_quality,true)" in scan.metadata().apply("PushedFilters")


def test_executive_kpis_scan_each_source_once_without_joins(silver):
    operator_names = [
        node.nodeName()
        for node in get_executed_operators(kpis.executive_kpis(*silver.values()))
    ]
    assert sum("Scan" in name for name in operator_names) == 3
    assert not any("Join" in name or "Cartesian" in name for name in operator_names)


def test_history_queries_use_single_shuffle(silver):
    assert get_shuffle_row_counts(trends.build_attribute_history(silver["repos"])) == [
        NUM_ROWS
    ]
    assert get_shuffle_row_counts(trends.compute_download_growth(silver["models"])) == [
        NUM_ROWS
    ]


def test_output_file_count_scales_with_partition_size(spark, as_if_large, tmp_path):
    records_df = generate_records_df(
        spark,
        "models",
        model_id="md5(string(id))",
        batch_date="DATE'2025-03-01' + int(id < 20)",
    )
    load_daily_partitions(records_df, MODELS, str(tmp_path))
    table = MODELS.table(spark, str(tmp_path))
    large_partition_files, small_partition_files = (
        len(list(Path(table.day_path(day(day_number))).glob("*.parquet")))
        for day_number in (1, 2)
    )
    assert large_partition_files > 1
    assert small_partition_files == 1


def test_selecting_latest_records_from_raw_uses_single_shuffle(spark):
    assert (
        len(
            get_shuffle_row_counts(
                REPOS.current(
                    REPOS.clean(generate_records_df(spark, "repos", repo_id="id"))
                )
            )
        )
        == 1
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        get_shuffle_row_counts(
            ensure_parallelism(spark.range(100, numPartitions=num_cores))
        )
        == []
    )
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == num_cores
    )
