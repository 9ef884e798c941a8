"""CLI subcommand handlers. Their docstrings are used as help text."""

from argparse import Namespace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from activitymart import catalog
from activitymart.operators.concurrency import map_concurrently
from activitymart.operators.incremental import (
    Retry,
    append_rows,
    merge_rows,
    replace_rows,
)
from activitymart.plans import load as loading
from activitymart.plans import transform as building
from activitymart.plans.dimensions import latest_user_dim, post_dim
from activitymart.plans.etl import Run, run_etl, run_lines_etl
from activitymart.plans.extract import (
    land_documents,
    land_lines,
    read_landed_records,
    stage_uploads,
    get_staging_table,
)
from activitymart.plans.fact import latest_fact
from activitymart.plans.flatten import POST_ORDER
from activitymart.plans.legacy import transform_legacy_feed
from activitymart.plans.upkeep import (
    compact_comments,
    fill_calendar,
    separate_invalid_facts,
)
from activitymart.schema import (
    CALENDAR,
    COMMENT,
    ENGAGEMENT,
    POST,
    RECORDS_WITHOUT_COMMENT_TEXT,
    STAR_TABLES,
    TABLE_SCHEMAS,
    USER,
    StarTable,
)
from activitymart.sources.catalog_table import CatalogWarehouse
from activitymart.sources.exports import read_lines, read_uploads
from activitymart.sources.jdbc_table import JdbcWarehouse
from activitymart.sources.parquet_table import ParquetTable, ParquetWarehouse
from activitymart.sources.scratch import materialize, scratch_folder
from activitymart.sources.tables import create_views
from activitymart.sources.targets import RenamedTables, StoredTable, Warehouse
from activitymart.streaming.feeds import read_folder_stream
from activitymart.streaming.runner import StreamSettings

DOCUMENT_FORMATS = ("json", "export_files")
LINE_FORMATS = ("jsonl", "export_lines")


def _read_source(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.format == "json":
        return read_uploads(spark, options.source)
    if options.format == "jsonl":
        return read_lines(spark, options.source)
    if options.format == "staged":
        staging_table = get_staging_table(spark, options.source)
        if not staging_table.exists():
            raise FileNotFoundError(f"Nothing has been staged in {options.source}.")
        return staging_table.read()
    return spark.read.schema(TABLE_SCHEMAS[options.format]).parquet(options.source)


def _read_properties(path: Path | None) -> dict[str, str]:
    lines = path.read_text().splitlines() if path else []
    pairs = (
        line.partition("=")
        for line in lines
        if "=" in line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    scheme, _, database = options.warehouse.partition(":")
    if scheme == "catalog":
        return CatalogWarehouse(spark, database, options.buckets)
    if scheme != "jdbc":
        return ParquetWarehouse(spark, options.warehouse)
    properties = _read_properties(options.jdbc_properties)
    return JdbcWarehouse(
        spark,
        options.warehouse,
        properties,
        options.jdbc_schema,
        options.jdbc_connections,
    )


def _get_target_table(
    spark: SparkSession, options: Namespace, table: StarTable
) -> StoredTable:
    name = table.stored_name(dict(options.target))
    return _open_warehouse(spark, options).table(name, table.schema, [table.key])


def _open_aliased_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    aliases = {
        table.warehouse_name: table.stored_name(dict(options.target))
        for table in STAR_TABLES
    }
    return RenamedTables(_open_warehouse(spark, options), aliases)


def _get_selected_tables(options: Namespace) -> list[StarTable]:
    return [
        table
        for table in STAR_TABLES
        if not options.table or table.name in options.table
    ]


def _parse_load_keys(options: Namespace) -> dict[str, list[str]]:
    return {table: columns.split(",") for table, columns in options.key}


def _build_retry_policy(options: Namespace) -> Retry:
    return Retry(options.attempts, options.pause)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the full ETL pipeline; rerun with the same name to resume."""
    run_config = Run(
        options.name,
        options.work,
        output_files=options.files,
        keep_unengaged=options.keep_unengaged,
        fail_on_violation=options.fail_on_violation,
        targets=dict(options.target),
        keys=_parse_load_keys(options),
        retry=_build_retry_policy(options),
    )
    source_df = _read_source(spark, options)
    warehouse = _open_warehouse(spark, options)
    if options.format in LINE_FORMATS:
        run_lines_etl(source_df, run_config, warehouse)
    else:
        run_etl(source_df, options.staging, run_config, warehouse, options.only_new)


def extract(spark: SparkSession, options: Namespace) -> None:
    """Copy raw JSON documents into a staging area; a newer upload replaces an older one."""
    stage_uploads(_read_source(spark, options), options.staging)


def transform(spark: SparkSession, options: Namespace) -> None:
    """Build, validate and write the star schema; malformed JSON is kept in OUTPUT/landed."""
    source_df = _read_source(spark, options)
    landing_path = f"{options.output}/landed"
    settings = (
        options.output,
        options.files,
        options.keep_unengaged,
        options.fail_on_violation,
    )
    if options.format == "legacy_posts":
        transform_legacy_feed(source_df, *settings)
    elif options.format == "user_records":
        building.transform(source_df, *settings)
    else:
        land_source = land_lines if options.format in LINE_FORMATS else land_documents
        land_source(source_df, landing_path)
        building.transform(read_landed_records(spark, landing_path), *settings)


def validate(spark: SparkSession, options: Namespace) -> None:
    """Check transformed tables for duplicates, nulls in required columns and negative counts."""
    tables = {
        table: building.read_transformed(spark, options.transformed, table)
        for table in _get_selected_tables(options)
    }
    _write_or_show(
        building.check_tables(spark, tables, options.fail_on_violation), options
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load transformed tables into the warehouse; by default, insert only rows with new keys."""
    targets = dict(options.target)
    warehouse = _open_warehouse(spark, options)
    specs = loading.star_specs(
        options.transformed,
        targets,
        _parse_load_keys(options),
        _get_selected_tables(options),
    )
    loading.load(
        spark,
        specs,
        warehouse,
        options.name,
        _build_retry_policy(options),
        options.mode,
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill typed records one export month at a time; reruns skip completed months."""
    records_df = _read_source(spark, options)

    def backfill_table(table: StarTable) -> None:
        loading.backfill_by_month(
            records_df,
            partial(building.build_table, table=table),
            _get_target_table(spark, options, table),
            _parse_load_keys(options).get(table.name, [table.key]),
            options.name,
            _build_retry_policy(options),
        )

    map_concurrently(spark, backfill_table, _get_selected_tables(options))


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest user profiles and post engagement counts from typed records."""
    records_df = spark.read.schema(RECORDS_WITHOUT_COMMENT_TEXT).parquet(options.source)
    for table, build_latest in ((USER, latest_user_dim), (ENGAGEMENT, latest_fact)):
        target = _get_target_table(spark, options, table)
        merge_rows(
            materialize(build_latest(records_df)),
            target,
            [table.key],
            retry=_build_retry_policy(options),
        )


def repair_calendar(spark: SparkSession, options: Namespace) -> None:
    """Add the timestamps that date-keyed loads skipped to the calendar dimension."""
    facts_df, comments_df = (
        _get_target_table(spark, options, table).read()
        for table in (ENGAGEMENT, COMMENT)
    )
    fill_calendar(
        facts_df,
        comments_df,
        _get_target_table(spark, options, CALENDAR),
        retry=_build_retry_policy(options),
    )


def load_strictly(spark: SparkSession, options: Namespace) -> None:
    """Load deduplicated new posts from typed records; posts without an ID go to rejected_posts."""
    posts_df = post_dim(_read_source(spark, options), *POST_ORDER)
    target = _get_target_table(spark, options, POST)
    rejected_table = _open_warehouse(spark, options).table(
        "rejected_posts", posts_df.schema
    )
    loading.load_strictly(
        posts_df,
        target,
        rejected_table,
        POST.key,
        POST_ORDER,
        options.name,
        _build_retry_policy(options),
    )


def repair_facts(spark: SparkSession, options: Namespace) -> None:
    """Quarantine duplicate fact rows and rows with negative counts in rejected_facts."""
    fact_table = _get_target_table(spark, options, ENGAGEMENT)
    scratch_dir = scratch_folder(spark, "checked")
    paths = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    separate_invalid_facts(fact_table.read(), *paths)
    valid_df, invalid_df = map(spark.read.parquet, paths)
    rejected_table = _open_warehouse(spark, options).table(
        "rejected_facts", invalid_df.schema
    )
    # Write the rejected rows first so that a failure between the two writes loses no data.
    append_rows(invalid_df, rejected_table, options.name, _build_retry_policy(options))
    replace_rows(valid_df, fact_table, options.name, _build_retry_policy(options))


def repair_comments(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the comment table to remove exact duplicates."""
    comment_table = _get_target_table(spark, options, COMMENT)
    deduplicated_df = compact_comments(
        comment_table.read(), scratch_folder(spark, "compacted")
    )
    replace_rows(deduplicated_df, comment_table, retry=_build_retry_policy(options))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table's small files into a few large ones without changing the data."""
    for table in _get_selected_tables(options):
        target = _get_target_table(spark, options, table)
        replace_rows(target.read(), target, retry=_build_retry_policy(options))


def publish(spark: SparkSession, options: Namespace) -> None:
    """Export a full snapshot of each table to a new folder as plain Parquet for any reader."""
    for table in _get_selected_tables(options):
        df = _get_target_table(spark, options, table).read()
        df.write.parquet(f"{options.output}/{table.warehouse_name}.parquet")


def superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of overwritten data, which may be purged once no reader needs them."""
    for table in _get_selected_tables(options):
        target = _get_target_table(spark, options, table)
        if isinstance(target, ParquetTable):
            for folder in target.superseded_folders():
                print(folder)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a stream over Parquet files arriving in a folder; reruns resume from the checkpoint."""
    spec = catalog.STREAMS[options.stream]
    sources = zip(options.inbox, spec.reads)
    input_dfs = [
        read_folder_stream(spark, *source, schema=spec.schema) for source in sources
    ]
    settings = StreamSettings(options.folder, options.interval)
    warehouse_args = (
        [_open_warehouse(spark, options), dict(options.target)]
        if spec.loads_warehouse
        else []
    )
    running_stream = spec.start(*input_dfs, settings, *warehouse_args)
    running_stream.wait()
    if running_stream.table.exists():
        _write_or_show(running_stream.table.read(), options)


def job(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, model or trial load without modifying the data folder or warehouse."""
    _write_or_show(
        catalog.JOBS[options.job](spark, _open_aliased_warehouse(spark, options)),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the tables of a data folder or warehouse."""
    create_views(spark, _open_aliased_warehouse(spark, options))
    _write_or_show(spark.sql(options.query), options)
