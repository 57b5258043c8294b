"""DuckDB SQL equivalents of the string parsers, shared by the analysis and job queries."""


def day(expr: str) -> str:
    """Build SQL that parses a valid ``yyyy-MM-dd`` date, or returns null."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def number(expr: str) -> str:
    """Build SQL that parses a finite decimal number, or returns null."""
    matches_format = (
        f"regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END"


def parse_bounded_int(expr: str, low: int = -(2**63), high: int = 2**63 - 1) -> str:
    """Build SQL that parses an integer between ``low`` and ``high`` inclusive, or returns null."""
    value = f"try_cast({expr} AS BIGINT)"
    matches_format = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {matches_format} AND {value} BETWEEN {low} AND {high} THEN {value} END"


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"
