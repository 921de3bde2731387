"""Jobs that build the views and marts on top of the paper table."""

from pyspark.sql import DataFrame

from paperlake.operators.models import (
    categorised_papers,
    encoder_input,
    paper_facts,
    staged_papers,
)
from paperlake.plans.warehouse import Warehouse
from paperlake.quality.rules import assert_models_valid
from paperlake.runtime import materialised


def load_taxonomy(warehouse: Warehouse, taxonomy: DataFrame) -> None:
    """Overwrite the taxonomy table. Null or duplicate category ids fail validation, to prevent join fan-out."""
    assert_models_valid({"category_taxonomy": taxonomy})
    warehouse.taxonomy.overwrite(taxonomy)


def register_views(papers: DataFrame, taxonomy: DataFrame) -> dict[str, DataFrame]:
    """Register ``stg_papers`` and ``int_papers_categories`` as temporary views and return them."""
    views = {
        "stg_papers": staged_papers(papers),
        "int_papers_categories": categorised_papers(papers, taxonomy),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_marts(
    warehouse: Warehouse, taxonomy: DataFrame, papers: DataFrame | None = None
) -> None:
    """Load the taxonomy, register the views and rebuild both marts from the paper table or ``papers``."""
    load_taxonomy(warehouse, taxonomy)
    is_grouped_by_month = papers is None and not warehouse.papers.amendments.pending()
    if papers is None:
        warehouse.papers.open_for_writing()
        papers = warehouse.papers.read()
    inputs = (papers, warehouse.taxonomy.read())
    register_views(*inputs)
    warehouse.facts.overwrite(paper_facts(*inputs), already_grouped=is_grouped_by_month)
    warehouse.encoder_input.overwrite(encoder_input(*inputs))


def update_facts(warehouse: Warehouse, loaded_records: DataFrame) -> None:
    """Recompute facts for each ``paper_id`` in ``loaded_records``, rewriting only the changed monthly partitions.

    If these include every paper loaded since the last build or update, the fact table matches a full
    ``build_marts`` run with the stored taxonomy. Null, duplicate and unknown ids are tolerated.
    """
    warehouse.papers.open_for_writing()
    papers = warehouse.papers.read_keys(loaded_records.select("paper_id").distinct())
    with materialised(paper_facts(papers, warehouse.taxonomy.read())) as facts:
        warehouse.facts.merge(facts)


def read_models(
    warehouse: Warehouse, papers: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the stored taxonomy, the stored marts and both views, keyed by model name."""
    taxonomy = warehouse.taxonomy.read()
    return {
        "category_taxonomy": taxonomy,
        **register_views(
            warehouse.papers.read() if papers is None else papers, taxonomy
        ),
        "fct_papers": warehouse.facts.read(),
        "fct_papers_embeddings": warehouse.encoder_input.read(),
    }
