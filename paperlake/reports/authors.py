"""Reports on authors and code repository owners. Author names are compared by exact match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from paperlake.functions.dates import year_of
from paperlake.functions.papers import distinct_authors, extract_repository_links
from paperlake.functions.text import words
from paperlake.operators.graph import connected_components, random_walk_scores

# HyperLogLog sketches with 2**14 registers have a relative error of about 1%.
_SKETCH_BITS = 14

_NAME_SUFFIX = r"^(?:Jr|Sr|II|III|IV)\.?\z"


def author_stats(papers: DataFrame) -> DataFrame:
    """Return each author's paper counts (total and with code), publication date range and most frequent category."""
    stats_by_category = (
        papers.select(
            explode(distinct_authors()).alias("author"),
            "primary_category",
            "has_code",
            "date_published",
        )
        .groupBy("author", "primary_category")
        .agg(
            count("*").alias("papers"),
            count_if("has_code").alias("with_code"),
            F.min("date_published").alias("first"),
            F.max("date_published").alias("last"),
        )
    )
    top_category = F.min(
        when(
            col("primary_category").isNotNull(),
            struct(-col("papers"), "primary_category"),
        )
    )
    return stats_by_category.groupBy("author").agg(
        F.sum("papers").alias("paper_count"),
        F.sum("with_code").alias("code_papers"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
        top_category["primary_category"].alias("main_category"),
    )


def name_variants(papers: DataFrame) -> DataFrame:
    """Map each author name to its most frequent variant, with paper counts per variant and across variants.

    The snapshot uses "Family Given" while the feed uses "Given Family Jr", so two names match if their
    tokens are rotations of each other once the suffix is removed. Grouping by the lexicographically
    smallest rotation avoids pairwise comparisons. A name with no tokens forms its own group.
    """
    paper_authors = papers.select(
        "paper_id", explode(distinct_authors()).alias("author")
    )
    paper_authors = paper_authors.withColumn("words", words("author"))
    token_count = size("words")
    has_suffix = (token_count >= 3) & get("words", token_count - 1).rlike(_NAME_SUFFIX)
    without_suffix = paper_authors.withColumn(
        "words", F.slice("words", 1, token_count - has_suffix.cast("int"))
    )
    rotations = transform(
        "words",
        lambda _, offset: F.slice(concat("words", "words"), offset + 1, token_count),
    )
    normalized = without_suffix.withColumn(
        "name", coalesce(array_join(array_min(rotations), " "), "author")
    )

    variant_counts = normalized.groupBy("name", "author").agg(
        count("*").alias("paper_count")
    )
    top_variant = F.min(struct(-col("paper_count"), "author"))["author"]
    canonical_names = variant_counts.groupBy("name").agg(
        top_variant.alias("canonical_author"), count("*").alias("variant_count")
    )
    merged_counts = normalized.groupBy("name").agg(
        count_distinct("paper_id").alias("merged_paper_count")
    )
    joined = variant_counts.join(canonical_names, "name").join(merged_counts, "name")
    return joined.select(
        "author",
        "canonical_author",
        "variant_count",
        "paper_count",
        "merged_paper_count",
    )


def active_authors(papers: DataFrame) -> DataFrame:
    """Return paper counts and approximate distinct author counts by category and year, by category and overall.

    HyperLogLog sketches are built once per category and year, then merged for the higher rollup levels.
    """
    group_keys = ("primary_category", "year")
    paper_authors = papers.select(
        "primary_category",
        year_of("date_published").alias("year"),
        posexplode_outer(distinct_authors()).alias("position", "author"),
    )
    sketches = paper_authors.groupBy(*group_keys).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("papers"),
        hll_sketch_agg("author", _SKETCH_BITS).alias("sketch"),
    )
    rollup_level = get(lit(["year", "category", "total"]), bit_count(grouping_id()))
    totals = sketches.rollup(*group_keys).agg(
        rollup_level.alias("level"),
        F.sum("papers").alias("paper_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("author_estimate"),
    )
    return totals.select("level", *group_keys, "paper_count", "author_estimate")


def author_communities(papers: DataFrame) -> DataFrame:
    """Find connected components of the co-authorship graph, each identified by the author name that sorts first.

    Linking each paper's authors to one of them gives the same components as creating an edge for every pair.
    """
    author_lists = papers.select(distinct_authors().alias("team")).withColumn(
        "other", array_min("team")
    )
    edges = author_lists.select(explode("team").alias("node"), "other")
    components = connected_components(edges.select("node").distinct(), edges)
    return components.toDF("author", "community", "community_size")


def author_centrality(
    papers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's random-walk centrality in the co-authorship graph. The scores sum to 1."""
    author_lists = papers.select(distinct_authors().alias("names"))
    return random_walk_scores(author_lists, iterations, damping).toDF(
        "author", "score", "paper_count"
    )


def repository_owners(papers: DataFrame) -> DataFrame:
    """Return the paper count, repository count and first publication date for each linked repository owner."""
    links = concat(
        extract_repository_links("comment"), extract_repository_links("abstract")
    )
    paper_links = papers.select(
        "paper_id", "date_published", explode(links).alias("link")
    )
    repository = lower("link")
    return paper_links.groupBy(substring_index(repository, "/", 1).alias("owner")).agg(
        count_distinct("paper_id").alias("paper_count"),
        count_distinct(repository).alias("repository_count"),
        F.min("date_published").alias("first_published"),
    )
