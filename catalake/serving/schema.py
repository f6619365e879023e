"""The star schema: two dimension tables and ten fact tables, with database-style constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from catalake.gold.kpis import METRIC_TYPES
from catalake.sources.schemas import Columns


@dataclass(frozen=True)
class ServingTable:
    """Definition of a star schema table, loaded from the source dataset named by ``origin``.

    ``widths`` sets maximum string lengths in characters, ``required`` columns cannot be null or empty, and
    ``unique`` columns cannot contain duplicates. Fact tables use a generated surrogate ``id`` as their ``key``;
    ``identity`` is the natural key that matches rows across loads. ``defaults`` apply only to columns
    missing from the input and never replace nulls in existing columns.
    """

    name: str
    origin: str
    columns: Columns
    widths: Mapping[str, int]
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    key: str = "id"
    identity: tuple[str, ...] = ()
    defaults: Mapping[str, int | bool] = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        """The stored schema: the key, then the data columns, then the ``inserted_at`` timestamp."""
        return {self.key: "bigint", **self.columns, "inserted_at": "timestamp_ntz"}


def _zero_defaults(*names: str) -> dict[str, int]:
    return dict.fromkeys(names, 0)


DIM_REPOSITORIES = ServingTable(
    name="dim_repositories",
    origin="dim_repositories",
    columns={
        "repo_id": "bigint",
        "full_name": "string",
        "owner": "string",
        "language": "string",
        "license": "string",
        "created_at": "timestamp",
        "topics_count": "int",
        "is_fork": "boolean",
    },
    widths={"full_name": 255, "owner": 100, "language": 50, "license": 50},
    required=("full_name",),
    key="repo_id",
    defaults={"topics_count": 0, "is_fork": False},
)

DIM_MODELS = ServingTable(
    name="dim_models",
    origin="dim_models",
    columns={
        "model_id": "string",
        "author": "string",
        "model_name": "string",
        "pipeline_tag": "string",
        "library_name": "string",
        "tags_count": "int",
        "created_at": "timestamp",
    },
    widths={
        "model_id": 255,
        "author": 100,
        "model_name": 255,
        "pipeline_tag": 100,
        "library_name": 100,
    },
    required=("model_id",),
    key="model_id",
    defaults=_zero_defaults("tags_count"),
)

DETAIL_FACTS = (
    ServingTable(
        name="fact_repo_trends",
        origin="top_repos",
        columns={
            "batch_date": "date",
            "full_name": "string",
            "owner": "string",
            "language": "string",
            "stars": "bigint",
            "forks": "bigint",
            "engagement_score": "bigint",
            "engagement_rank": "int",
            "engagement_percentile": "double",
            "topics_count": "int",
            "license": "string",
            "is_high_quality": "boolean",
        },
        widths={"full_name": 255, "owner": 100, "language": 50, "license": 50},
        required=("batch_date", "full_name"),
        identity=("full_name", "batch_date"),
        defaults=_zero_defaults("stars", "forks", "engagement_score", "topics_count"),
    ),
    ServingTable(
        name="fact_topic_trends",
        origin="topic_trends",
        columns={
            "batch_date": "date",
            "topic": "string",
            "repo_count": "bigint",
            "total_stars": "bigint",
            "avg_stars_per_repo": "bigint",
            "topic_rank": "int",
        },
        widths={"topic": 100},
        required=("topic",),
        identity=("topic",),
        defaults=_zero_defaults("repo_count", "total_stars", "avg_stars_per_repo"),
    ),
    ServingTable(
        name="fact_org_leaderboard",
        origin="org_leaderboard",
        columns={
            "batch_date": "date",
            "organization": "string",
            "repo_count": "bigint",
            "total_stars": "bigint",
            "total_forks": "bigint",
            "top_repo_stars": "bigint",
            "avg_stars": "double",
            "org_rank": "int",
        },
        widths={"organization": 100},
        required=("organization",),
        identity=("organization",),
        defaults=_zero_defaults(
            "repo_count", "total_stars", "total_forks", "top_repo_stars"
        ),
    ),
    ServingTable(
        name="fact_model_metrics",
        origin="top_models",
        columns={
            "batch_date": "date",
            "model_id": "string",
            "author": "string",
            "pipeline_tag": "string",
            "downloads": "bigint",
            "likes": "bigint",
            "library_name": "string",
            "rank_in_category": "int",
            "global_rank": "int",
            "download_quartile": "int",
            "tags_count": "int",
        },
        widths={
            "model_id": 255,
            "author": 100,
            "pipeline_tag": 100,
            "library_name": 100,
        },
        required=("model_id",),
        identity=("model_id", "batch_date"),
        defaults=_zero_defaults("downloads", "likes"),
    ),
    ServingTable(
        name="fact_author_leaderboard",
        origin="author_leaderboard",
        columns={
            "batch_date": "date",
            "author": "string",
            "model_count": "bigint",
            "total_downloads": "bigint",
            "total_likes": "bigint",
            "top_model_downloads": "bigint",
            "avg_downloads": "double",
            "influence_score": "double",
            "download_rank": "int",
        },
        widths={"author": 100},
        required=("author",),
        identity=("author",),
        defaults=_zero_defaults(
            "model_count", "total_downloads", "total_likes", "top_model_downloads"
        ),
    ),
    ServingTable(
        name="fact_task_summary",
        origin="task_summary",
        columns={
            "batch_date": "date",
            "pipeline_tag": "string",
            "model_count": "bigint",
            "total_downloads": "bigint",
            "total_likes": "bigint",
            "avg_downloads": "bigint",
            "max_downloads": "bigint",
            "category_rank": "int",
            "prev_category_downloads": "bigint",
            "download_share_pct": "double",
        },
        widths={"pipeline_tag": 100},
        required=("pipeline_tag",),
        identity=("pipeline_tag",),
        defaults=_zero_defaults(
            "model_count",
            "total_downloads",
            "total_likes",
            "avg_downloads",
            "max_downloads",
        ),
    ),
    ServingTable(
        name="fact_research_trends",
        origin="category_trends",
        columns={
            "batch_date": "date",
            "primary_category": "string",
            "category_label": "string",
            "paper_count": "bigint",
            "avg_authors_per_paper": "double",
            "max_authors": "int",
            "cross_disciplinary_count": "bigint",
            "cross_disciplinary_pct": "double",
            "activity_rank": "int",
        },
        widths={"primary_category": 20, "category_label": 100},
        required=("primary_category",),
        identity=("primary_category", "batch_date"),
        defaults=_zero_defaults("paper_count", "cross_disciplinary_count"),
    ),
    ServingTable(
        name="fact_author_metrics",
        origin="prolific_authors",
        columns={
            "batch_date": "date",
            "author": "string",
            "paper_count": "bigint",
            "category_breadth": "bigint",
            "categories_published_in": "array<string>",
            "categories_str": "string",
            "author_rank": "int",
        },
        widths={"author": 255},
        required=("author",),
        identity=("author",),
        defaults=_zero_defaults("paper_count", "category_breadth"),
    ),
    ServingTable(
        name="fact_cross_disciplinary",
        origin="cross_disciplinary",
        columns={
            "batch_date": "date",
            "category_combo": "string",
            "paper_count": "bigint",
            "avg_authors": "bigint",
            "combo_rank": "int",
        },
        widths={"category_combo": 255},
        required=("category_combo",),
        identity=("category_combo",),
        defaults=_zero_defaults("paper_count"),
    ),
)

KPI_FACT = ServingTable(
    name="fact_executive_kpis",
    origin="executive_kpis",
    columns={"batch_date": "date", **METRIC_TYPES},
    widths={"top_repo_name": 255, "top_model_id": 255, "top_research_category": 20},
    required=("batch_date",),
    unique=("batch_date",),
    identity=("batch_date",),
)

FACTS = {fact.name: fact for fact in (*DETAIL_FACTS, KPI_FACT)}
SERVING_TABLES = {
    table.name: table for table in (DIM_REPOSITORIES, DIM_MODELS, *FACTS.values())
}
