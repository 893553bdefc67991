"""Viewing and search analytics for a video service."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.hosted import ChatEndpoint
from tastetrail.classification.models import Model, build_label_model
from tastetrail.config import Config, ModelConfig, load_config
from tastetrail.domain import SEARCH_MONTHS
from tastetrail.errors import ConfigError, InputError
from tastetrail.operators.search import rename_month_columns
from tastetrail.plans.archive import run_archive_job
from tastetrail.plans.content import run_content_job
from tastetrail.plans.erasure import SearchStore
from tastetrail.plans.mapping import classify_vocabulary
from tastetrail.plans.refresh import (
    REFRESH_SECTIONS,
    publish_warehouse,
    run_full_refresh,
)
from tastetrail.plans.search import read_searches, reclassify, run_search_job
from tastetrail.plans.sharing import run_sample_job
from tastetrail.queries.listing import all_queries
from tastetrail.session import build_session, settings
from tastetrail.sources.day_files import read_day_file_stream
from tastetrail.storage.parquet import read_and_validate
from tastetrail.streaming.viewing import DayFileIngest

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Config, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if the configuration or input is invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastetrail").setLevel(logging.INFO)
    try:
        config = load_config(args.config) if args.config else Config()
        config.require(*args.sections)
        spark = build_session(**vars(config.spark))
        args.run(spark, config, args).show(args.show, truncate=False)
    except (ConfigError, InputError) as error:
        print(f"tastetrail: {error}", file=sys.stderr)
        return 1
    return 0


def build_model_from_config(spark: SparkSession, config: ModelConfig) -> Model:
    """Build the model defined in the ``model`` config section."""
    if config.labels_path:
        model = build_label_model(
            read_and_validate(spark, [config.labels_path], ["keyword", "genre"])
        )
    else:
        endpoint = ChatEndpoint(config.url, config.name, config.api_key_variable)
        model = endpoint.as_model(max_concurrent_calls=config.max_concurrent_calls)
    return replace(model, instruction=config.instruction or model.instruction)


def _run_content(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """build the viewing fact from day files"""
    return run_content_job(spark, config.content_interactions).fact


def _run_watch(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """incrementally ingest new records from day files, once or continuously"""
    job = DayFileIngest(spark, args.folder)
    lines = read_day_file_stream(
        spark, config.content_interactions.base_path, args.files_per_batch
    )
    job.start(lines, args.interval).awaitTermination()
    return job.result().orderBy("log_date", ascending=False)


def _run_search(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """build the search fact from two months of folders"""
    result = run_search_job(
        spark, config.search, build_model_from_config(spark, config.model)
    )
    return rename_month_columns(result.fact, config.search.months)


def _run_reclassify(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """rebuild the search fact with an updated model and count users by outcome"""
    changes = reclassify(
        spark, config.search, build_model_from_config(spark, config.model)
    )
    return changes.groupBy("outcome").count().orderBy("outcome")


def _run_classify(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """classify all keywords from both months, ignoring the keyword limit"""
    model = build_model_from_config(spark, config.model)
    search_config = config.search
    return classify_vocabulary(
        read_searches(spark, search_config),
        model,
        args.folder,
        search_config.batch_size,
    )


def _run_warehouse(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """publish the stored facts with their dimensions and marts, and show the reports"""
    return publish_warehouse(spark, config).reports()


def _run_refresh(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """run content, search and warehouse, skipping what is up to date"""
    return run_full_refresh(spark, config, build_model_from_config(spark, config.model))


def _run_sql(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """run a SQL statement on the warehouse"""
    publish_warehouse(spark, config)
    # Without this, a double-quoted category column would silently be parsed as a string literal.
    with settings(spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
        return spark.sql(args.statement)


def _run_sample(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """write a pseudonymised user-level sample"""
    return run_sample_job(spark, config.sample)


def _run_archive(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """deduplicate searches from a directory tree of Parquet deliveries and archive them by month"""
    archive = run_archive_job(spark, args.deliveries, args.output)
    return archive.groupBy("period").count().orderBy("period")


def _run_erase(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """erase users from the search logs, the search fact and its dimensions in a folder"""
    salt = config.sample.salt if config.sample else ""
    months = config.search.months if config.search else SEARCH_MONTHS
    return SearchStore(spark, args.folder, salt, months).erase(
        read_and_validate(spark, [args.requests])
    )


def _run_query(spark: SparkSession, config: Config, args: Arguments) -> DataFrame:
    """run a ready-made query on a folder of archive tables"""
    result = all_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastetrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *sections: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--config", required=bool(sections), help="TOML or YAML file"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.set_defaults(run=handler, sections=sections)
        return command

    add_command("content", _run_content, "content_interactions")
    add_command("search", _run_search, "search", "model")
    add_command("reclassify", _run_reclassify, "search", "model")
    add_command("warehouse", _run_warehouse, *REFRESH_SECTIONS)
    add_command("refresh", _run_refresh, *REFRESH_SECTIONS, "model")
    add_command("sample", _run_sample, "sample")
    add_command("sql", _run_sql, *REFRESH_SECTIONS).add_argument("statement")
    classify = add_command("classify", _run_classify, "search", "model")
    classify.add_argument("folder", help="where the calls and the mapping are kept")
    watch = add_command("watch", _run_watch, "content_interactions")
    watch.add_argument(
        "folder", help="where the records, the quarantine and the progress are kept"
    )
    watch.add_argument(
        "--interval", help="keep running and look this often, e.g. '5 minutes'"
    )
    watch.add_argument("--files-per-batch", type=int, default=1000)
    archive = add_command("archive", _run_archive)
    archive.add_argument("deliveries", help="the folder to read, at any depth")
    archive.add_argument("output", help="the archive to replace")
    erase = add_command("erase", _run_erase)
    erase.add_argument("folder", help="where the tables lie under their names")
    erase.add_argument("requests", help="a Parquet table with the column user_id")
    query = add_command("query", _run_query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="new Parquet folder for the result")
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
