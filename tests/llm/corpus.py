"""Helpers for building small test corpora. All texts are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from activitymart.llm.tables import SCHEMAS
from tests.support import assert_matches_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\x0b\x0c\r\n",
    "one",
    "It's they're we've I'm you'll he'd ''s 'S don't'",
    "tabs\tand  doubled   blanks \n and a hard space\x1c\x85 at the end  ",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 中文没有空格 🙂‍🙂 ½ ٣ é \x00",
    "letters of recent Unicode versions: a՘b aᲉb \U0001e6c0",
    "a<|endoftext|>b <|endoftext|><|endoftext|>  <|endoftext|",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "digest",
        "number",
        "tally",
        "rare",
        "pieces",
        "line",
        "position",
        "gone",
        "first",
    ),
    *(
        "node",
        "group",
        "sketch",
        "terms",
        "result",
        "copy",
        "length",
        "shard",
        "count",
        "vector",
    ),
    *("cell", "payload", "block", "end", "_word", "_bits", "_first", "odd.name"),
)
_STOP_WORDS = "the of and to in is that for".split()


def table(spark, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_documents_df(spark, rows) -> DataFrame:
    """Create documents from (id, text, language, source) tuples; omitted fields are null."""
    return table(spark, "documents", rows)


def make_edge_case_rows(texts) -> list[tuple]:
    """Assign ids to ``texts`` and the edge cases; add a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, "another text under the first id"), (None, rows[0][1])]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def generate_words(seed: int, count: int) -> list[str]:
    """Generate prose-like words: every third is a stop word and the rest are nearly all unique."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=6)) if i % 3 else rng.choice(_STOP_WORDS)
        for i in range(count)
    ]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(generate_words(seed, count))


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_corpus_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    ctes = ", ".join(f"{name} AS (FROM '{folder}/{name}.parquet')" for name in SCHEMAS)
    assert_matches_sql(result_df, folder, f"WITH {ctes} FROM ({sql})")
