"""SQL fragments shared by the DuckDB reference queries."""

SPLIT_FIELDS_EXPR = (
    "CASE WHEN rtrim(line, ',') <> '' THEN string_split(rtrim(line, ','), ',') END"
)


def is_decimal(field: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"coalesce(regexp_full_match({field}, '{pattern}') AND isfinite(try_cast({field} AS DOUBLE)), false)"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"date_trunc('month', {utc_day(timestamp)})::DATE"
