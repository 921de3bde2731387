"""Run a paperlake job on a warehouse directory, manually or from any scheduler."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paperlake.enrichment import jobs as enrichment
from paperlake.enrichment.encoders import Encoder, HashEncoder, TransformerEncoder
from paperlake.enrichment.tagging import KEYWORD_COUNT
from paperlake.enrichment.vocabulary import EncodedVocabulary
from paperlake.plans import flows, landing, loading, marts
from paperlake.plans.warehouse import Warehouse
from paperlake.quality.enrichment import coverage, preview_embeddings
from paperlake.quality.profile import profile_tables
from paperlake.quality.rules import check_models
from paperlake.reports import dashboard
from paperlake.runtime import build_session
from paperlake.schemas import FEED_RESULT
from paperlake.scope import ALL_MONTHS, TRACKED_CATEGORIES, MonthRange, SubmissionWindow
from paperlake.search.exact import DEFAULT_TOP_K, search_text
from paperlake.sources.feed import (
    find_malformed_pages,
    parse_feed_pages,
    read_feed_pages,
    read_feed_results,
    quarantine_pages,
)
from paperlake.sources.lake import Lake
from paperlake.sources.seeds import read_keyword_titles, read_taxonomy
from paperlake.streaming import ingestion, monitors
from paperlake.streaming.micro_batches import StreamRunner, read_file_stream

_MAX_DISPLAY_ROWS = 1000
_FLAG_KWARGS = {"action": "store_true"}
_DATE_KWARGS = {"type": date.fromisoformat}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--lake": {"help": "a lake outside the warehouse"},
    "--lake-id-key": {
        "help": "a second JSON key for the paper id in that lake's files"
    },
    "--categories": {
        "type": lambda text: text.split(","),
        "default": TRACKED_CATEGORIES,
        "help": f"comma-separated (default: {','.join(TRACKED_CATEGORIES)})",
    },
    "--period": {
        "type": MonthRange.parse,
        "default": ALL_MONTHS,
        "help": "2022-03, or 2021-11:2022-02 (default: all)",
    },
    "--snapshot": {
        "required": True,
        "help": "JSON Lines files, or archives ending in .zip",
    },
    "--feed": {"required": True, "help": "folder of landed feed files"},
    "--feed-format": {"choices": ["parquet", "json", "xml"], "default": "parquet"},
    "--feed-prefix": {
        "default": "x",
        "help": "namespace prefix of the feed's own XML elements",
    },
    "--taxonomy": {"required": True, "help": "CSV file of the categories"},
    "--keywords": {"required": True, "help": "CSV file with a title column"},
    "--start": {
        "required": True,
        "help": "first minute of the window, as an ISO time in UTC",
    },
    "--end": {"required": True, "help": "last minute of the window"},
    "--first": {**_DATE_KWARGS, "required": True, "help": "first date"},
    "--last": {**_DATE_KWARGS, "required": True, "help": "last date"},
    "--run-date": {**_DATE_KWARGS, "help": "default: today in UTC"},
    "--run-dates": {
        **_DATE_KWARGS,
        "nargs": "*",
        "default": [],
        "help": "the daily runs to make after the backfill",
    },
    "--results": {
        "help": f"write whole results as Parquet under this folder, instead of showing {_MAX_DISPLAY_ROWS} rows"
    },
    "--limit": {
        "type": int,
        "default": 0,
        "help": "papers per category (default: no limit)",
    },
    "--output": {"help": "write here instead of the lake, replacing earlier results"},
    "--force": {**_FLAG_KWARGS, "help": "replace category-months that exist"},
    "--given-name-first": {**_FLAG_KWARGS, "help": "write names as Given Family"},
    "--monthly": {
        **_FLAG_KWARGS,
        "help": "a paper's latest file month wins, not its latest update",
    },
    "--only-if-newer": {
        **_FLAG_KWARGS,
        "help": "never overwrite a paper with an older record",
    },
    "--all": {**_FLAG_KWARGS, "help": "also redo papers that are already embedded"},
    "--outdated": {
        **_FLAG_KWARGS,
        "help": "redo only papers whose vector is broken, by another model or outdated",
    },
    "--keyword-count": {"type": int, "default": KEYWORD_COUNT},
    "--batch-size": {"type": int, "help": "texts per call of the model"},
    "--model": {
        "help": "folder with model.onnx and tokenizer.json (default: the hashing encoder)"
    },
    "--count": {"type": int, "default": DEFAULT_TOP_K, "help": "hits per text"},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--interval": {
        "help": "keep running, for example every '5 minutes' (default: stop when caught up)"
    },
    "text": {"nargs": "+"},
    "target": {
        "choices": ["papers", "lake", "daily-counts", "scorecards", "revisions"]
    },
}
_FEED_OPTIONS = "--feed --feed-format --feed-prefix --categories"


def _land_snapshot(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a period of the bulk snapshot into the lake."""
    scope = (args.snapshot, args.period, args.categories)
    kwargs = {"force": args.force, "given_name_first": args.given_name_first}
    _output_results(
        args, landed=landing.land_snapshot(warehouse.lake, *scope, **kwargs)
    )


def _land_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a time window of the feed into the lake."""
    report = landing.land_feed(
        warehouse.lake,
        _read_feed(warehouse, args),
        SubmissionWindow.parse(args.start, args.end),
        args.categories,
        limit=args.limit,
        force=args.force,
        output_path=args.output,
    )
    _output_results(args, landed=report)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Merge lake files into the paper table."""
    merged_count = loading.load_lake(
        warehouse,
        args.period,
        args.categories,
        monthly=args.monthly,
        only_if_newer=args.only_if_newer,
    )
    print(f"Merged {merged_count} papers.")


def _build_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Load the taxonomy and rebuild both marts."""
    marts.build_marts(warehouse, _read_taxonomy(warehouse, args))


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the lake, paper table and marts for a period from the snapshot."""
    inputs = (args.snapshot, _read_taxonomy(warehouse, args))
    flows.backfill(
        warehouse,
        *inputs,
        args.period,
        args.categories,
        monthly=args.monthly,
        force=args.force,
    )


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest month-to-date feed data and refresh the marts."""
    run_date = args.run_date or datetime.now(UTC).date()
    inputs = (_read_feed(warehouse, args), _read_taxonomy(warehouse, args))
    flows.refresh(warehouse, *inputs, run_date, args.categories, limit=args.limit)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Catch up on missed daily runs."""
    inputs = (_read_feed(warehouse, args), _read_taxonomy(warehouse, args))
    flows.catch_up(
        warehouse, *inputs, args.first, args.last, args.categories, limit=args.limit
    )


def _bootstrap(warehouse: Warehouse, args: Namespace) -> None:
    """Set up a new warehouse from the snapshot and the feed."""
    inputs = (
        args.snapshot,
        _read_feed(warehouse, args),
        _read_taxonomy(warehouse, args),
    )
    flows.bootstrap(
        warehouse,
        *inputs,
        args.period,
        args.run_dates,
        args.categories,
        limit=args.limit,
    )


def _run_data_tests(warehouse: Warehouse, args: Namespace) -> int:
    """Run the declared data tests and exit with status 1 if any fail."""
    results = check_models(marts.read_models(warehouse)).toPandas()
    print(results.to_string(index=False))
    return 0 if results["passed"].all() else 1


def _profile(warehouse: Warehouse, args: Namespace) -> None:
    """Show table columns and sizes, embedding coverage and a preview of the embeddings."""
    tables = (
        warehouse.papers,
        warehouse.facts,
        warehouse.encoder_input,
        warehouse.embeddings,
        warehouse.keywords,
    )
    embeddings = warehouse.embeddings.read()
    profile_df = profile_tables(
        {table.path.rpartition("/")[2]: table.read() for table in tables}
    )
    coverage_df = coverage(warehouse.facts.read(), embeddings)
    _output_results(
        args,
        columns=profile_df,
        coverage=coverage_df,
        preview=preview_embeddings(embeddings),
    )


def _show_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Show the dashboard metrics for a date range."""
    facts = dashboard.read_date_range(warehouse.facts, args.first, args.last)
    _output_results(
        args,
        scorecards=dashboard.scorecards(facts),
        categories=dashboard.category_shares(facts).orderBy(
            "paper_count", ascending=False
        ),
        years=dashboard.yearly_counts(facts).orderBy("year", "category"),
    )


def _enrich(warehouse: Warehouse, args: Namespace) -> None:
    """Tag and embed the papers that have no embedding yet."""
    vocabulary = EncodedVocabulary(
        read_keyword_titles(warehouse.spark, args.keywords),
        _load_encoder(warehouse, args),
    )
    kwargs = {"keyword_count": args.keyword_count, "batch_size": args.batch_size}
    if args.outdated and not args.all:
        enriched_count = enrichment.enrich_outdated(warehouse, vocabulary, **kwargs)
    else:
        enriched_count = enrichment.enrich(
            warehouse, vocabulary, backfill=args.all, **kwargs
        )
    print(f"Enriched {enriched_count} papers.")


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact pending updates into the tables and keep only each paper's latest completed enrichment."""
    warehouse.papers.fold()
    enrichment.compact(warehouse)


def _search(warehouse: Warehouse, args: Namespace) -> None:
    """Show the top papers for each query text, ranked by similarity."""
    tables = (warehouse.embeddings.read(), warehouse.papers.read())
    hits = search_text(args.text, *tables, _load_encoder(warehouse, args), args.count)
    _output_results(args, vertical=True, hits=hits.orderBy("query_id", "hit_rank"))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream incoming feed files into the paper table, the lake or a live table."""
    results = _read_feed(warehouse, args, as_stream=True)
    runner = StreamRunner(args.checkpoint, args.interval)
    live_tables = monitors.LiveTables(warehouse.spark, warehouse.root)
    match args.target:
        case "papers":
            query = ingestion.start_upserts(
                results, warehouse.papers, runner, args.categories
            )
        case "lake":
            query = ingestion.start_landing(
                results, warehouse.lake, runner, args.categories
            )
        case "daily-counts":
            query = monitors.start_daily_counts(results, live_tables, runner)
        case "scorecards":
            query = monitors.start_scorecards(
                results, live_tables, runner, args.categories
            )
        case _:
            query = monitors.start_revision_tracking(results, live_tables, runner)
    if args.feed_format == "xml":
        malformed = find_malformed_pages(
            read_feed_pages(warehouse.spark, args.feed, as_stream=True),
            args.feed_prefix,
        )
        quarantine_runner = StreamRunner(
            f"{args.checkpoint}/broken_responses", args.interval
        )
        _await_all(
            query,
            quarantine_runner.start(
                malformed,
                lambda batch: quarantine_pages(batch, warehouse.broken_responses),
            ),
        )
    else:
        query.awaitTermination()


def _await_all(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. On the first failure, stop the others and raise it."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


_JOBS = {
    "land-snapshot": (
        _land_snapshot,
        "--snapshot --period --categories --force --given-name-first --results",
    ),
    "land-feed": (
        _land_feed,
        f"{_FEED_OPTIONS} --start --end --limit --force --output --results",
    ),
    "load": (_load, "--period --categories --monthly --only-if-newer"),
    "marts": (_build_marts, "--taxonomy"),
    "backfill": (
        _backfill,
        "--snapshot --taxonomy --period --categories --monthly --force",
    ),
    "refresh": (_refresh, f"{_FEED_OPTIONS} --taxonomy --run-date --limit"),
    "catch-up": (_catch_up, f"{_FEED_OPTIONS} --taxonomy --first --last --limit"),
    "bootstrap": (
        _bootstrap,
        f"--snapshot {_FEED_OPTIONS} --taxonomy --period --run-dates --limit",
    ),
    "test": (_run_data_tests, ""),
    "profile": (_profile, "--results"),
    "dashboard": (_show_dashboard, "--first --last --results"),
    "enrich": (
        _enrich,
        "--keywords --all --outdated --keyword-count --batch-size --model",
    ),
    "compact": (_compact, ""),
    "search": (_search, "text --count --model --results"),
    "stream": (_stream, f"target {_FEED_OPTIONS} --checkpoint --interval"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(prog="paperlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, job_options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in f"--warehouse {job_options} --lake --lake-id-key".split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    spark = build_session()
    lake = Lake(spark, args.lake, args.lake_id_key) if args.lake else None
    job, _ = _JOBS[args.job]
    return job(Warehouse(spark, args.warehouse, lake), args) or 0


def _read_feed(
    warehouse: Warehouse, args: Namespace, as_stream: bool = False
) -> DataFrame:
    spark = warehouse.spark
    if args.feed_format == "xml":
        quarantine_path = None if as_stream else warehouse.broken_responses
        return parse_feed_pages(
            read_feed_pages(spark, args.feed, as_stream),
            quarantine_path,
            args.feed_prefix,
        )
    if as_stream:
        return read_file_stream(spark, args.feed, FEED_RESULT, args.feed_format)
    return read_feed_results(spark, args.feed, args.feed_format)


def _read_taxonomy(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_taxonomy(warehouse.spark, args.taxonomy)


def _load_encoder(warehouse: Warehouse, args: Namespace) -> Encoder:
    """Load the encoder. A model is identified by its directory name, which is stored with every vector."""
    return (
        HashEncoder()
        if args.model is None
        else TransformerEncoder.from_folder(warehouse.spark, args.model)
    )


def _output_results(
    args: Namespace, vertical: bool = False, **results: DataFrame
) -> None:
    for name, df in results.items():
        if args.results:
            df.write.parquet(f"{args.results}/{name}")
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=False, vertical=vertical)
