"""Command-line interface. Run with ``python -m firmbook <command>`` or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmbook.catalog import discover_queries
from firmbook.functions.codes import typed_cnpj
from firmbook.operators.frames import create_small_dataframe, union_all
from firmbook.plans.dossiers.assembly import build_dossiers_for_ids
from firmbook.plans.dossiers.documents import (
    DOSSIER_EXPORT,
    to_documents,
    export_all_dossiers,
)
from firmbook.plans.dossiers.screening import screen_ids
from firmbook.plans.ingest.dump import Dump, sum_counts_by_table
from firmbook.plans.ingest.loading import load_tables
from firmbook.plans.ingest.normalising import export_delimited, with_normalised_text
from firmbook.plans.ingest.reconciliation import reconcile
from firmbook.plans.ingest.refresh import full_refresh, reload_tables
from firmbook.plans.ingest.rollover import roll_over
from firmbook.plans.ingest.staging import repair_staging
from firmbook.plans.ingest.strict import strict_import
from firmbook.plans.market import prospects
from firmbook.plans.quality import accents, malformed
from firmbook.plans.search import code_lists, establishments, general, names, responses
from firmbook.plans.search.batch import create_single_search
from firmbook.plans.storage import layout, migration, sizes, statistics
from firmbook.plans.updates.deliveries import clean_deliveries
from firmbook.plans.updates.dossiers import DOSSIERS, refresh_dossiers, store_dossiers
from firmbook.plans.updates.merge import merge_deliveries
from firmbook.registry import RawRegistry, StoredRegistry, open_registry
from firmbook.session import build_session
from firmbook.sources.extracts import DELIVERIES, REQUESTS, read_extract, stream_extract
from firmbook.sources.store import TableStore
from firmbook.streaming import alerts, dump_ingest, lookups, upserts
from firmbook.tables import MAIN_TABLES, TABLES_BY_NAME

logger = logging.getLogger(__name__)

DUMP_REPORTS = {
    "files": lambda dump: dump.files,
    "counts": lambda dump: malformed.line_count_report(
        dump.salvaged().counts_per_file()
    ),
    "rates": lambda dump: malformed.malformed_row_rates(
        dump.salvaged().counts_per_file()
    ),
    "examples": lambda dump: malformed.malformed_row_examples(dump.salvaged().records),
    "encodings": accents.file_encoding_audit,
}

SEARCHES = {
    general.ROUTE: responses.search_responses,
    establishments.ESTABLISHMENT_ROUTE: establishments.establishment_search,
    establishments.ACTIVITY_ROUTE: establishments.activity_search,
    names.ROUTE: names.name_term_search,
    **dict.fromkeys(code_lists.ROUTES, code_lists.code_list_search),
}

# argparse settings for each command parameter. Parameters with a default value become --options.
ARGUMENTS = {
    "dump": {"help": "folder tree of raw dump files"},
    "data": {"help": "folder of Parquet extracts, or a store"},
    "store": {"help": "folder of the store to write to or report on"},
    "searches": {"help": "Parquet table of saved searches"},
    "requests": {"help": "Parquet table of clients' lookups"},
    "query": {"help": "a name printed by the list command"},
    "tables": {"nargs": "+", "choices": TABLES_BY_NAME},
    "report": {"choices": DUMP_REPORTS},
    "route": {"choices": SEARCHES},
    "job": {"choices": ("upsert", "answers", "usage", "alerts")},
    "ids": {"nargs": "+", "help": "establishment ids, with or without punctuation"},
    "filters": {
        "nargs": "*",
        "type": lambda pair: pair.split("=", 1),
        "help": "NAME=VALUE",
    },
    "page": {"type": int},
    "page_size": {"type": int},
    "database": {
        "help": "also register and analyze the tables in this catalog database"
    },
    "interval": {
        "help": "keep running and look for new input this often, e.g. '1 minute'"
    },
}


def refresh(spark: SparkSession, dump: str, store: str) -> DataFrame:
    """Rebuild all ten typed tables from a monthly dump."""
    return full_refresh(spark, dump, store)


def rollover(spark: SparkSession, dump: str, store: str) -> DataFrame:
    """Refresh a live store from a new monthly dump and report what changed."""
    return roll_over(spark, dump, store)


def reload(spark: SparkSession, dump: str, store: str, tables: list[str]) -> DataFrame:
    """Reload only the specified tables from their dump files."""
    return reload_tables(spark, dump, store, tables)


def import_strictly(spark: SparkSession, dump: str, store: str) -> DataFrame:
    """Import only files in which every record has the expected field count."""
    return strict_import(spark, dump, store)


def stage(spark: SparkSession, dump: str, store: str) -> DataFrame:
    """Load or repair the string-typed staging tables so they match the dump files."""
    return repair_staging(spark, dump, store)


def load(spark: SparkSession, data: str, store: str) -> DataFrame:
    """Clean the raw Parquet extracts and load them into the ten typed tables."""
    table_store = TableStore(spark, store)
    counts_df = load_tables(RawRegistry(spark, data).raw, table_store)
    statistics.refresh_statistics(table_store)
    return counts_df


def inspect_dump(spark: SparkSession, dump: str, report: str) -> DataFrame:
    """Profile dump files before importing them."""
    return DUMP_REPORTS[report](Dump.from_folder(spark, dump))


def verify(spark: SparkSession, dump: str, store: str) -> DataFrame:
    """Reconcile record counts between the dump files and the stored tables."""
    source = Dump.from_folder(spark, dump)
    expected_df = sum_counts_by_table(
        union_all([source.counts_per_file(), source.failed_files()])
    )
    return reconcile(expected_df, TableStore(spark, store))


def export_csv(spark: SparkSession, dump: str, store: str) -> None:
    """Export dump files as normalised UTF-8 delimited files."""
    df = with_normalised_text(
        Dump.from_folder(spark, dump).salvaged(mark_gaps=False).records
    )
    logger.info("Exported to %s", export_delimited(df, TableStore(spark, store)))


def export_dossiers(spark: SparkSession, data: str, store: str, filters: list) -> None:
    """Export establishment dossiers as JSON, optionally applying general search filters."""
    registry = open_registry(spark, data)
    table_store = TableStore(spark, store)
    if filters:
        general.export_search(registry, table_store, **dict(filters))
    else:
        export_all_dossiers(registry, table_store)
    export_name = general.SEARCH_EXPORT if filters else DOSSIER_EXPORT
    logger.info("Exported to %s", table_store.location(export_name))


def export_responses(
    spark: SparkSession, data: str, searches: str, store: str
) -> DataFrame:
    """Export the full response for each saved general search as JSON."""
    registry = open_registry(spark, data)
    searches_df = spark.read.parquet(searches)
    return responses.export_responses(registry, searches_df, TableStore(spark, store))


def export_prospects(spark: SparkSession, data: str, store: str) -> DataFrame:
    """Export a contact list of all active companies with direct contact details."""
    return prospects.export_prospects(
        open_registry(spark, data), TableStore(spark, store)
    )


def screen(spark: SparkSession, store: str, requests: str) -> DataFrame:
    """Strictly validate client-supplied ids and quarantine malformed ones in the store."""
    registry = StoredRegistry(TableStore(spark, store))
    return screen_ids(registry, spark.read.parquet(requests), registry.store)


def dossier(spark: SparkSession, data: str, ids: list[str]) -> DataFrame:
    """Show the dossier documents for the given establishment ids."""
    raw_ids_df = create_small_dataframe(
        spark, ([raw_id] for raw_id in ids), "typed string"
    )
    cnpj_df = raw_ids_df.select(typed_cnpj("typed").alias("cnpj"))
    return to_documents(build_dossiers_for_ids(open_registry(spark, data), cnpj_df))


def search(
    spark: SparkSession,
    data: str,
    route: str,
    filters: list,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Run a search and show one page of results. General searches include totals and filters."""
    searches = create_single_search(spark, route, page, page_size, **dict(filters))
    results_df = SEARCHES[route](open_registry(spark, data), searches)
    return results_df if route == general.ROUTE else results_df.orderBy("place")


def merge(spark: SparkSession, data: str, store: str) -> None:
    """Merge incremental deliveries into the stored establishment table."""
    deliveries_df = clean_deliveries(read_extract(spark, data, DELIVERIES))
    merge_deliveries(TableStore(spark, store), deliveries_df)


def build_dossiers(spark: SparkSession, store: str) -> None:
    """Rebuild all dossiers and overwrite the stored dossier table."""
    registry = StoredRegistry(TableStore(spark, store))
    store_dossiers(registry, registry.store)
    logger.info("Stored in %s", registry.store.location(DOSSIERS))


def update_dossiers(spark: SparkSession, store: str) -> DataFrame:
    """Rebuild the stored dossiers of new and changed establishments after a merge."""
    registry = StoredRegistry(TableStore(spark, store))
    refreshed_df = refresh_dossiers(registry, registry.store, registry.establishments())
    return refreshed_df.groupBy("outcome").count()


def retype(spark: SparkSession, store: str) -> None:
    """Migrate stored string-typed tables to date, decimal and length-limited string columns."""
    for table in MAIN_TABLES:
        migration.migrate_column_types(TableStore(spark, store), table)


def lay_out(spark: SparkSession, store: str) -> DataFrame:
    """Write a copy of the establishments, partitioned by opening month and sorted for searches."""
    registry = StoredRegistry(TableStore(spark, store))
    partitioned_df = layout.write_by_opening_month(
        registry.establishments(), registry.store
    )
    return layout.describe_partitions(partitioned_df)


def analyze(spark: SparkSession, store: str, database: str | None = None) -> DataFrame:
    """Refresh the column statistics of the stored tables."""
    if database:
        statistics.register_in_catalog(TableStore(spark, store), database)
    return statistics.refresh_statistics(TableStore(spark, store))


def storage(spark: SparkSession, store: str) -> DataFrame:
    """Show the row count and size in bytes of each stored table."""
    return sizes.storage_report(TableStore(spark, store))


def superseded(spark: SparkSession, store: str) -> DataFrame:
    """List the directories of superseded table versions, which are unused and safe to delete."""
    versions = (
        TableStore(spark, store).versions(name).values() for name in TABLES_BY_NAME
    )
    return create_small_dataframe(
        spark, ([path] for paths in versions for path in [*paths][:-1]), "folder string"
    )


def watch(
    spark: SparkSession, dump: str, store: str, interval: str | None = None
) -> None:
    """Stage the dump files that have arrived in a directory since the last run."""
    table_store = TableStore(spark, store)
    dump_ingest.start_dump_ingest(
        dump, table_store, interval=interval
    ).awaitTermination()


def stream(
    spark: SparkSession, job: str, data: str, store: str, interval: str | None = None
) -> None:
    """Process the deliveries or requests that have arrived since the last run."""
    table_store = TableStore(spark, store)

    def read_stream(name: str) -> DataFrame:
        return stream_extract(spark, data, name)

    match job:
        case "upsert":
            query = upserts.start_establishment_upsert(
                read_stream(DELIVERIES), table_store, interval
            )
        case "answers":
            registry = StoredRegistry(table_store)
            query = lookups.start_lookup_answers(
                read_stream(REQUESTS), registry, table_store, interval
            )
        case "usage":
            query = lookups.start_daily_usage(
                read_stream(REQUESTS), table_store, interval
            )
        case _:
            input_streams = read_stream(REQUESTS), read_stream(DELIVERIES)
            query = alerts.start_watch_alerts(
                *input_streams, table_store, interval=interval
            )
    query.awaitTermination()


def run(spark: SparkSession, query: str, data: str) -> DataFrame:
    """Run a report, search or model by name."""
    queries = discover_queries()
    if query not in queries:
        raise SystemExit(f"There is no query {query!r}; see the list command.")
    return queries[query](spark, data)


COMMANDS = (
    *(
        refresh,
        rollover,
        reload,
        import_strictly,
        stage,
        load,
        inspect_dump,
        verify,
        export_csv,
    ),
    *(
        export_dossiers,
        export_responses,
        export_prospects,
        dossier,
        screen,
        search,
        run,
    ),
    *(merge, build_dossiers, update_dossiers, watch, stream),
    *(retype, lay_out, analyze, storage, superseded),
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmbook", description="Company registry jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parser.set_defaults(command=None)
    subparsers.add_parser("list", help="Name the queries that run accepts.")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(subparsers.add_parser(name, help=command.__doc__), command)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = (
            name
            if parameter.default is parameter.empty
            else f"--{name.replace('_', '-')}"
        )
        parser.add_argument(flag, **ARGUMENTS[name])
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON lines, or write it as Parquet."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmbook").setLevel(logging.INFO)
    output_path = args.pop("output")
    max_rows = args.pop("rows")
    result_df = command(build_session(), **args)
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
        return
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    json_rows = result_df.limit(max_rows + 1).selectExpr(json_expr).collect()
    for (line,) in json_rows[:max_rows]:
        print(line)
    if len(json_rows) > max_rows:
        logger.warning(
            "There are more than these %d rows; see --rows and --output", max_rows
        )
