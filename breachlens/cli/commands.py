"""CLI command handlers. Each function's docstring is used as its help text."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from breachlens.cli.invocation import Invocation
from breachlens.jobs import conversion, history, ingest, marts, promotion, training
from breachlens.jobs.preview import preview_settings
from breachlens.jobs.refresh import full_refresh
from breachlens.jobs.rejects import REJECT_TABLES
from breachlens.jobs.reports import Reports
from breachlens.model.monitoring import compute_weekly_quality
from breachlens.operators.constraints import enforce_constraints
from breachlens.plans.loads import get_accepted_rows
from breachlens.queries.index import QUERIES
from breachlens.settings import Settings
from breachlens.sources.inputs import PORTAL_ARCHIVE, read_table
from breachlens.sources.warehouse import Warehouse
from breachlens.streaming import breaches, csv_loads, exports, vulnerabilities
from breachlens.streaming.tables import LIVE_TABLES
from breachlens.tables import CORE_TABLES, RAW_BREACHES

_JOB_TABLES = (history.BREACH_HISTORY, promotion.MODEL_COMPARISON, *REJECT_TABLES)
TABLES = {table.name: table for table in (*CORE_TABLES, *_JOB_TABLES, *LIVE_TABLES)}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "industries": Reports.industries,
    "industry-trends": Reports.industry_trends,
    "ransomware-leaders": Reports.ransomware_leaders,
    "ransomware-trend": Reports.ransomware_trend,
    "pressure-trend": Reports.pressure_trend,
    "top-risks": Reports.top_risks,
    "scores": Reports.scores,
    "briefing": Reports.briefing,
}

# Stream name -> (start function, builder for the positional arguments after the warehouse).
STREAMS: dict[str, tuple[Callable, Callable[[Invocation], list]]] = {
    "portal-exports": (exports.convert_exports, lambda run: [run.stream("exports")]),
    "breach-upserts": (breaches.upsert_breaches, lambda run: [run.stream("loads")]),
    "csv-loads": (
        csv_loads.load_csv_files,
        lambda run: [run.landing("loads"), run.options.files_per_batch],
    ),
    "industry-metrics": (
        breaches.maintain_industry_mart,
        lambda run: [run.stream("loads")],
    ),
    "mega-breach-alerts": (
        breaches.alert_on_mega_breaches,
        lambda run: [run.stream("loads")],
    ),
    "score-breaches": (
        breaches.score_reports,
        lambda run: [
            run.stream("loads"),
            run.model_path(),
            marts.compute_pressure(run.warehouse, run.options.as_of),
        ],
    ),
    "kev-pressure": (
        vulnerabilities.maintain_pressure,
        lambda run: [run.stream("feeds"), run.options.as_of],
    ),
    "cve-enrichment": (
        vulnerabilities.track_enrichment,
        lambda run: [run.stream("responses")],
    ),
    "fetch-health": (
        vulnerabilities.watch_fetch_health,
        lambda run: [run.stream("responses")],
    ),
    "enrichment-delay": (
        vulnerabilities.measure_enrichment_delay,
        lambda run: [run.stream("feeds"), run.stream("responses")],
    ),
}


def convert(run: Invocation) -> None:
    """Convert portal exports to unified breach CSV files."""
    options = run.options
    formats = run.settings.date_formats
    exports_df = run.exports(options.input)
    result = conversion.convert_exports(
        exports_df, options.output, options.portal_url, formats
    )
    print(
        f"Wrote {result.rows_written} rows; {result.unusable_files} files were unusable."
    )


def convert_archive(run: Invocation) -> None:
    """Convert a single large export stored as a Parquet table of cells."""
    df = read_table(run.spark, run.options.input, PORTAL_ARCHIVE)
    formats = run.settings.date_formats
    result = conversion.convert_archive(
        df, run.options.output, run.options.portal_url, formats
    )
    print(f"Wrote {result.rows_written} rows.")


def load_exports(run: Invocation) -> None:
    """Convert portal exports and upsert them into the raw breach table."""
    exports_df = run.exports(run.options.input)
    summary, _ = ingest.load_exports(run.warehouse, exports_df, run.options.portal_url)
    print(summary)


def ingest_breaches(run: Invocation) -> None:
    """Upsert unified breach loads into the raw breach table."""
    loads_df = run.loads(run.options.input)
    if run.options.update_mart:
        print(
            f"Restated {marts.update_industry_mart(run.warehouse, loads_df).count()} mart rows."
        )
    else:
        print(ingest.ingest_breaches(run.warehouse, loads_df))


def revision_history(run: Invocation) -> None:
    """Record breach version history. Run before ingesting the loads overwrites prior versions."""
    version_count = history.record_revisions(
        run.warehouse, run.loads(run.options.input)
    )
    print(f"Wrote {version_count} versions.")


def ingest_kev(run: Invocation) -> None:
    """Upsert KEV feed entries into the raw catalog table."""
    print(ingest.ingest_catalog(run.warehouse, run.feeds(run.options.input)))


def enrich(run: Invocation) -> None:
    """Upsert severity data for catalog CVEs from scoring service responses."""
    print(
        ingest.enrich_cves(
            run.warehouse, run.responses(run.options.input), run.options.limit
        )
    )


def build_marts(run: Invocation) -> None:
    """Rebuild the staging tables and marts."""
    marts.build_marts(run.warehouse, run.options.as_of).show(truncate=False)


def refresh(run: Invocation) -> None:
    """Merge all provided inputs and rebuild the marts in a single pass."""
    full_refresh(run.warehouse, run.landed(), run.options.as_of).show(truncate=False)


def preview(run: Invocation) -> None:
    """Refresh a warehouse copy with the given settings and print a diff against the defaults."""
    warehouse = Warehouse(run.spark, run.options.warehouse)
    options = run.options
    diff_df = preview_settings(
        warehouse, run.landed(), run.settings, options.as_of, options.output
    )
    diff_df.show(options.show, truncate=False)


def retrain(run: Invocation) -> None:
    """Refresh the data, retrain, and promote the new model if it outperforms the saved one."""
    args = run.landed(), run.model_path(), run.options.as_of
    promotion.retrain_and_promote(run.warehouse, *args).show()


def monitor(run: Invocation) -> None:
    """Show the saved model's weekly performance on loads that have not been ingested yet."""
    accepted_df = get_accepted_rows(
        run.loads(run.options.input), run.settings.date_formats
    )
    pressure_df = marts.compute_pressure(run.warehouse, run.options.as_of)
    metrics = compute_weekly_quality(
        run.model(), accepted_df, run.read(RAW_BREACHES), pressure_df
    )
    run.emit(metrics.orderBy("week_start"))


def train(run: Invocation) -> None:
    """Train and save the high-impact model, and print its holdout AUC and classification report."""
    holdout = run.holdout()
    balanced = run.options.balanced
    path = run.model_path("high_impact_balanced") if balanced else run.model_path()
    for metrics_df in training.evaluate(
        training.train(holdout, path, balanced=balanced), holdout
    ):
        metrics_df.show(truncate=False)


def tune(run: Invocation) -> None:
    """Tune the regularization strength by cross-validation and save the refitted model."""
    training.tune(run.holdout(), run.model_path()).orderBy("c_exponent").show()


def challenge(run: Invocation) -> None:
    """Train and save a random forest challenger, and compare its holdout AUC to the champion's."""
    _, auc_scores = training.train_challenger(
        run.holdout(), run.model(), run.options.output
    )
    print(auc_scores)


def report(run: Invocation) -> None:
    """Run a dashboard report against the stored marts."""
    reports = Reports(run.warehouse, run.model_path(), run.options.as_of)
    report_args = (
        [run.options.industries] if run.options.name == "industry-trends" else []
    )
    run.emit(REPORTS[run.options.name](reports, *report_args))


def stream(run: Invocation) -> None:
    """Run a streaming query that updates tables from files in a landing directory."""
    start, build_args = STREAMS[run.options.name]
    start(
        run.warehouse, *build_args(run), interval=run.options.every
    ).awaitTermination()


def attach(run: Invocation) -> None:
    """Validate existing Parquet data and register it as a table without copying it."""
    table = TABLES[run.options.table]
    path = run.options.input
    row_count = enforce_constraints(read_table(run.spark, path, table.columns), table)
    run.warehouse.attach(table, path)
    print(f"Attached {row_count} rows.")


def show(run: Invocation) -> None:
    """Print or export a stored table."""
    run.emit(run.read(TABLES[run.options.table]))


def compact(run: Invocation) -> None:
    """Compact a table into a single directory and list the directories it no longer references."""
    table = TABLES[run.options.table]
    run.warehouse.compact(table, run.options.buckets)
    for folder in run.warehouse.unused_folders(table):
        print(folder)


def query(run: Invocation) -> None:
    """Run any job or analysis against a warehouse or directory of tables without modifying it."""
    name = run.options.name
    settings = None if run.settings == Settings() else run.settings
    options = {
        "as_of": run.options.as_of,
        "model_path": run.options.model,
        "settings": settings,
    }
    kwargs = {parameter: value for parameter, value in options.items() if value}
    if (
        unsupported := kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise ValueError(
            f"The query {name} takes no {min(unsupported).replace('_', '-')} option"
        )
    run.emit(QUERIES[name](run.spark, run.options.folder, **kwargs))
