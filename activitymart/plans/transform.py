"""Transform user records into the five star schema tables, then write and validate them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.operators.concurrency import map_concurrently, run_concurrently
from activitymart.operators.joins import union_all
from activitymart.operators.quality import (
    count_copies,
    enforce,
    quality_report,
    validate,
)
from activitymart.plans.dimensions import (
    calendar_dim,
    comment_dim,
    extract_comment_keys,
    post_dim,
    user_dim,
)
from activitymart.plans.fact import engagement_fact, select_fact_posts, reaction_fact
from activitymart.schema import (
    CALENDAR,
    COMMENT,
    ENGAGEMENT,
    POST,
    STAR_TABLES,
    USER,
    StarTable,
)
from activitymart.sources.scratch import materialize, scratch_folder
from activitymart.sources.tables import (
    read_table,
    read_without_comment_text,
    write_table,
)


class WrittenTables(dict[StarTable, DataFrame]):
    """The written tables, with each table's row count from validation in ``sizes``."""

    def __init__(
        self, tables: Mapping[StarTable, DataFrame], sizes: Mapping[StarTable, int]
    ):
        super().__init__(tables)
        self.sizes = sizes


def build_table(
    records: DataFrame, table: StarTable, keep_unengaged: bool = False
) -> DataFrame:
    """Build the lazy DataFrame for one star schema table."""
    if table is ENGAGEMENT:
        return engagement_fact(records, keep_unengaged)
    if table is CALENDAR:
        posts = select_fact_posts(records, keep_unengaged=keep_unengaged)
        return calendar_dim(posts, extract_comment_keys(records))
    return {USER: user_dim, POST: post_dim, COMMENT: comment_dim}[table](records)


def build_from_folder(spark: SparkSession, folder: str, table: StarTable) -> DataFrame:
    """Build a table from a data folder's ``user_records``, reading only the fields it needs."""
    if table is CALENDAR:
        return build_table(read_without_comment_text(spark, folder), table)
    return build_table(read_table(spark, folder, "user_records"), table)


def publish(
    rows: DataFrame,
    table: StarTable,
    output: str,
    files: int | None = None,
    fail_on_violation: bool = False,
    sizes: dict[StarTable, int] | None = None,
) -> DataFrame:
    """Overwrite the table at ``<output>/<name>`` and validate the written data.

    Validating the written files avoids recomputing the table. If ``sizes`` is given, the row count
    from validation is recorded in it.
    """
    written_df = write_table(rows, f"{output}/{table.name}", files)
    row_count = validate(written_df, table.name, table.rules, fail_on_violation)
    if sizes is not None:
        sizes[table] = row_count
    return written_df


def write_star_schema(
    tables: Mapping[StarTable, DataFrame],
    output: str,
    files: int | None = None,
    fail_on_violation: bool = False,
) -> WrittenTables:
    """Write and validate the given tables and their calendar dimension concurrently.

    The calendar is derived from the timestamps in the written fact and comment tables, so neither
    is recomputed.
    """
    spark = tables[ENGAGEMENT].sparkSession

    def write(table: StarTable) -> DataFrame:
        return write_table(tables[table], f"{output}/{table.name}", files)

    written = dict(zip(tables, map_concurrently(spark, write, tables)))
    calendar = calendar_dim(written[ENGAGEMENT], written[COMMENT])
    validations = [
        partial(validate, df, table.name, table.rules, fail_on_violation)
        for table, df in written.items()
    ]
    sizes: dict[StarTable, int] = {}
    write_calendar = partial(
        publish, calendar, CALENDAR, output, files, fail_on_violation, sizes
    )
    written[CALENDAR], *row_counts = run_concurrently(
        spark, write_calendar, *validations
    )
    sizes.update(zip(tables, row_counts))
    return WrittenTables(
        {table: written[table] for table in STAR_TABLES if table in written}, sizes
    )


def transform(
    records: DataFrame,
    output: str,
    files: int | None = None,
    keep_unengaged: bool = False,
    fail_on_violation: bool = False,
) -> WrittenTables:
    """Build, write and validate all five tables under ``output``. Any error fails the job.

    ``files`` is the number of files per table. Each builder scans only its own columns, so
    ``records`` should come from Parquet rather than be cached.
    """
    base_tables = (USER, POST, COMMENT, ENGAGEMENT)
    tables = {
        table: build_table(records, table, keep_unengaged) for table in base_tables
    }
    return write_star_schema(tables, output, files, fail_on_violation)


def read_transformed(spark: SparkSession, output: str, table: StarTable) -> DataFrame:
    """Read a table that ``transform`` wrote under ``output``."""
    return spark.read.schema(table.schema).parquet(f"{output}/{table.name}")


def check_tables(
    spark: SparkSession,
    tables: Mapping[StarTable, DataFrame],
    fail_on_violation: bool = False,
) -> DataFrame:
    """Return a data quality report with one row per table and rule.

    Violations are logged, or fail the job if ``fail_on_violation`` is set.
    """

    def build_report(table: StarTable) -> DataFrame:
        return materialize(quality_report(tables[table], table.name, table.rules))

    report = union_all(map_concurrently(spark, build_report, tables))
    enforce(report, fail_on_violation)
    return report


def describe_tables(tables: Mapping[StarTable, DataFrame]) -> DataFrame:
    """Count the rows, distinct rows, distinct load keys and null-key rows in each table."""

    def describe(table: StarTable, rows: DataFrame) -> DataFrame:
        null_key_count = F.when(F.isnull(table.key), F.col("_copies"))
        return count_copies(rows).agg(
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum("_copies")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct(table.key).alias("distinct_keys"),
            F.zeroifnull(F.sum(null_key_count)).alias("null_key_rows"),
        )

    return union_all(describe(table, df) for table, df in tables.items())


def _build_and_publish(spark: SparkSession, folder: str, table: StarTable) -> DataFrame:
    return publish(
        build_from_folder(spark, folder, table), table, scratch_folder(spark, "tables")
    )


def build_user_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the user dimension for ``user_records``."""
    return _build_and_publish(spark, folder, USER)


def build_post_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the post dimension for ``user_records``."""
    return _build_and_publish(spark, folder, POST)


def build_comment_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the comment dimension for ``user_records``."""
    return _build_and_publish(spark, folder, COMMENT)


def build_calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the calendar dimension for ``user_records``."""
    return _build_and_publish(spark, folder, CALENDAR)


def build_engagement_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, validate and read back the engagement fact table for ``user_records``."""
    return _build_and_publish(spark, folder, ENGAGEMENT)


def engagement_fact_all_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the engagement fact table, with zero counts for posts lacking reactions or comments."""
    return engagement_fact(
        read_table(spark, folder, "user_records"), keep_unengaged=True
    )


def build_reaction_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest count per post and reaction kind, including kinds with no fact column."""
    return reaction_fact(read_table(spark, folder, "user_records"))


def transform_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Transform ``user_records`` into scratch space and describe the five written tables."""
    records = read_table(spark, folder, "user_records")
    return describe_tables(transform(records, scratch_folder(spark, "tables")))


def validate_star_schema(
    spark: SparkSession, folder: str, fail_on_violation: bool = False
) -> DataFrame:
    """Validate the tables built from ``user_records`` against all rules, without writing them."""
    tables = {table: build_from_folder(spark, folder, table) for table in STAR_TABLES}
    return check_tables(spark, tables, fail_on_violation)
