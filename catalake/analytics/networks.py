"""Graph analytics for paper co-authorship and model lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.lists import extract_prefixed_values, sorted_set
from catalake.operators.ancestry import trace_roots
from catalake.operators.centrality import membership_pagerank
from catalake.operators.combine import lookup_join
from catalake.operators.components import connected_components
from catalake.silver.listings import high_quality
from catalake.sources.scratch import materialize

BASE_MODEL_PREFIX = "base_model:"


def coauthor_groups(papers: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph.

    Each paper-author row adds one edge from the paper to that author's first paper. This gives the same
    components as linking all coauthors, but avoids a quadratic edge count for papers with hundreds of authors.
    """
    authorships = _build_paper_authors(papers)
    authors = materialize(
        authorships.groupBy("author").agg(
            F.min("paper_no").alias("node"),
            F.count_if(F.col("place") == 0).alias("papers_led"),
        )
    )
    edges = lookup_join(authorships, authors, ["author"]).select(
        F.col("paper_no").alias("a"), F.col("node").alias("b")
    )
    members = materialize(lookup_join(authors, connected_components(edges), ["node"]))
    groups = members.groupBy("component").agg(
        F.min("author").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("papers_led").alias("group_papers"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "author", "group_id", "group_size", "group_papers"
    )


def author_influence(
    papers: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each author's PageRank in the bipartite author-paper graph. The scores sum to 1."""
    memberships = _build_paper_authors(papers).select(
        F.col("author").alias("member"), F.col("paper_no").alias("group")
    )
    return membership_pagerank(memberships, iterations, damping).toDF(
        "author", "paper_count", "influence"
    )


def resolve_model_lineage(current_models: DataFrame) -> DataFrame:
    """Resolve each model's root ancestor, using the first base-model tag as the parent."""
    parent = F.get(extract_prefixed_values(F.col("tags"), BASE_MODEL_PREFIX), 0)
    return trace_roots(
        current_models.select(F.col("model_id").alias("node"), parent.alias("parent"))
    ).select(
        F.col("node").alias("model_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "status",
    )


def _build_paper_authors(papers: DataFrame) -> DataFrame:
    """Return one row per high-quality paper and distinct author, materialized to keep generated IDs stable."""
    numbered = high_quality(papers).select(
        F.monotonically_increasing_id().alias("paper_no"), "authors"
    )
    return materialize(
        numbered.select(
            "paper_no",
            F.posexplode(sorted_set(F.col("authors"))).alias("place", "author"),
        )
    )
