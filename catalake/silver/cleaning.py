"""Row-level cleaning for each source. These transformations never shuffle or drop rows.

Cleaning runs in two stages. ``prepare_*`` does the minimum needed to rank records for deduplication.
``finish_*`` does the rest, which is more expensive, adds columns, and is needed only for retained rows.

Low-quality listings are flagged, not removed: gold tables filter on ``is_high_quality``, while
dimensions and histories include all rows. The flag is never null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import (
    list_length,
    null_to_empty_array,
    remove_prefixed_elements,
)
from catalake.functions.text import normalize_name, strip_latex
from catalake.functions.times import parse_instant, utc_date

UNKNOWN = "unknown"

# Default values for nulls, by source.
REPO_DEFAULTS = {
    "description": "",
    "stars": 0,
    "forks": 0,
    "watchers": 0,
    "open_issues": 0,
    "size_kb": 0,
    "language": "Unknown",
    "license": "Unknown",
}
MODEL_DEFAULTS = {
    "author": UNKNOWN,
    "downloads": 0,
    "likes": 0,
    "library_name": UNKNOWN,
}
PAPER_DEFAULTS = {"summary": "", "doi": ""}

# Tags that describe a model's hosting or lineage rather than what it does.
TECHNICAL_TAG_PREFIXES = ("region:", "deploy:", "base_model:")

# Default thresholds. A high-quality listing's stars, downloads or title length must be strictly greater.
STARS_QUALITY_THRESHOLD = 0
DOWNLOADS_QUALITY_THRESHOLD = 100
TITLE_LENGTH_QUALITY_THRESHOLD = 10


def prepare_repos(records: DataFrame) -> DataFrame:
    """Fill nulls with the repository defaults."""
    return records.fillna(REPO_DEFAULTS)


def finish_repos(
    prepared: DataFrame, limit: int = STARS_QUALITY_THRESHOLD
) -> DataFrame:
    """Normalize names and parse timestamps. High quality requires a known language and over ``limit`` stars."""
    language = normalize_name(F.col("language"))
    return prepared.withColumns(
        {
            "name": F.trim("name"),
            "full_name": F.trim("full_name"),
            "language": language,
            "owner_login": normalize_name(F.col("owner_login")),
            "created_at": parse_instant(F.col("created_at")),
            "updated_at": parse_instant(F.col("updated_at")),
            "topics": null_to_empty_array(F.col("topics")),
            "topics_count": list_length(F.col("topics")),
            "is_high_quality": (language != UNKNOWN) & (F.col("stars") > limit),
        }
    )


def prepare_models(records: DataFrame) -> DataFrame:
    """Fill nulls with the model defaults."""
    return records.fillna(MODEL_DEFAULTS)


def finish_models(
    prepared: DataFrame, limit: int = DOWNLOADS_QUALITY_THRESHOLD
) -> DataFrame:
    """Normalize names, parse timestamps and clean tags. High quality requires a task and over ``limit`` downloads."""
    tags = F.array_distinct(null_to_empty_array(F.col("tags")))
    cleaned_df = prepared.withColumns(
        {
            "author": normalize_name(F.col("author")),
            "model_name": F.trim("model_name"),
            "pipeline_tag": normalize_name(F.col("pipeline_tag")),
            "created_at": parse_instant(F.col("created_at")),
            "last_modified": parse_instant(F.col("last_modified")),
            "tags": tags,
            "clean_tags": remove_prefixed_elements(tags, TECHNICAL_TAG_PREFIXES),
            "is_high_quality": F.col("pipeline_tag").isNotNull()
            & (F.col("downloads") > limit),
        }
    )
    return cleaned_df.withColumn("tags_count", F.array_size("clean_tags"))


def prepare_papers(records: DataFrame) -> DataFrame:
    """Fill nulls with the paper defaults and parse the ``updated`` timestamp."""
    return records.fillna(PAPER_DEFAULTS).withColumn(
        "updated_ts", parse_instant(F.col("updated"))
    )


def finish_papers(
    prepared: DataFrame, limit: int = TITLE_LENGTH_QUALITY_THRESHOLD
) -> DataFrame:
    """Strip LaTeX from titles and derive date and author columns.

    High quality requires a title longer than ``limit``, a valid publication timestamp and at least one author.
    """
    parsed_df = prepared.withColumns(
        {
            "title": strip_latex(F.col("title")),
            "primary_category": F.upper(F.trim("primary_category")),
            "categories": F.array_distinct(null_to_empty_array(F.col("categories"))),
            "published_ts": parse_instant(F.col("published")),
            "author_count": list_length(F.col("authors")),
            "authors_str": F.array_join(null_to_empty_array(F.col("authors")), ", "),
        }
    )
    published_date = utc_date(F.col("published_ts"))
    is_complete = F.col("published_ts").isNotNull() & (F.col("author_count") > 0)
    return parsed_df.withColumns(
        {
            "published_date": published_date,
            "pub_year": F.year(published_date),
            "pub_month": F.month(published_date),
            "pub_quarter": F.quarter(published_date),
            "is_cross_disciplinary": F.array_size("categories") > 1,
            "is_high_quality": is_complete & (F.length("title") > limit),
        }
    )
