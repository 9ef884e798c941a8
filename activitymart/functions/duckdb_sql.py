"""DuckDB SQL equivalents of this package's column functions, used as a reference in tests."""

from activitymart.schema import REACTION_COLUMNS, REACTION_KINDS

FACT_REACTIONS = " + ".join(REACTION_COLUMNS)
FACT_ENGAGEMENT = f"{FACT_REACTIONS} + no_post_shares + comments_count"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r"[0-5]\d(?:\.\d{1,6})?"
_TIMESTAMP_PATTERN = rf"^\s*(\d{{4}}-\d\d-\d\d)(?:[T ]({_HOUR_MINUTE}:{_SECONDS})(?:Z|([+-]{_HOUR_MINUTE}))?)?\s*$"


def parse_timestamp(expr: str) -> str:
    date, time, zone = (
        f"regexp_extract({expr}, '{_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    local_time = f"try_cast(trim({date} || ' ' || {time}) AS TIMESTAMP)"
    offset = f"coalesce(nullif(ltrim({zone}, '+'), '') || ':00', '00:00:00')::INTERVAL"
    return f"CASE WHEN {date} >= '0001' THEN {local_time} - {offset} END"


def parse_integer(expr: str, data_type: str = "INT") -> str:
    is_integer = rf"regexp_full_match({expr}, '\s*[+-]?[0-9]+\s*')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {data_type}) END"


def label(expr: str) -> str:
    return f"nullif(lower(trim({expr}, ' ')), '')"


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def total_exported_reactions(reactions: str) -> str:
    return " + ".join(
        f"coalesce({reactions}['{kind}'], 0)::BIGINT" for kind in REACTION_KINDS
    )
