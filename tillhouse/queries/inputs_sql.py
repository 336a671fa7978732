"""DuckDB SQL expressions for parsing, rounding and aggregation, shared by the job queries."""

from tillhouse.functions.text import MISSING_TOKENS

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"


def present(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"(CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END)"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def matches_pattern(text: str, pattern: str) -> str:
    """Return SQL that checks whether the trimmed text fully matches a regex."""
    return f"regexp_full_match({stripped(text)}, '{pattern}')"


def as_id(text: str) -> str:
    """Return SQL that parses text as a BIGINT ID, or null if it is invalid."""
    has_valid_format = matches_pattern(text, r"[+-]?[0-9]{1,18}(\.[0-9]*)?")
    return f"(CASE WHEN {has_valid_format} THEN TRY_CAST(split_part({stripped(text)}, '.', 1) AS BIGINT) END)"


def as_date(text: str) -> str:
    """Return SQL that parses text as a timestamp, or null if it is invalid."""
    has_valid_format = matches_pattern(
        text,
        "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    )
    return f"(CASE WHEN {has_valid_format} AND NOT {matches_pattern(text, '0000.*')} THEN TRY_CAST({stripped(text)} AS TIMESTAMP) END)"


def as_amount(text: str) -> str:
    """Return SQL that parses text as a DOUBLE amount, or null if it is invalid or out of range."""
    has_valid_format = matches_pattern(
        text, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    number = f"TRY_CAST({stripped(text)} AS DOUBLE)"
    return f"(CASE WHEN {has_valid_format} AND abs({number}) < 1e14 THEN {number} END)"


def exact(amount: str, scale: int = 4) -> str:
    """Return SQL that casts a double to a decimal via its string form to avoid floating-point error."""
    return f"CAST(CAST(if(abs({amount}) < 1e-{scale + 1}, 0, {amount}) AS VARCHAR) AS DECIMAL(30, {scale}))"


def double(decimal: str) -> str:
    """Return SQL that casts a decimal to the nearest double."""
    return f"CAST(CAST({decimal} AS VARCHAR) AS DOUBLE)"


def round_to_cents(total: str) -> str:
    """Return SQL that rounds a decimal total half up to cents, treating null as 0."""
    return double(f"round(coalesce({total}, 0), 2)")


def money_sum(amount: str = "amount") -> str:
    """Return a SQL aggregate for the exact decimal sum, rounded to cents."""
    return round_to_cents(f"sum({exact(amount)})")


def money_mean(amount: str = "amount") -> str:
    """Return a SQL aggregate for the exact mean of non-negative values, rounded to cents with integer arithmetic."""
    scaled_sum = f"CAST(sum({exact(amount)}) * 10000 AS HUGEINT)"
    count = f"count({amount})"
    return round_to_cents(
        f"CAST((2 * {scaled_sum} + 100 * {count}) // nullif(200 * {count}, 0) AS DECIMAL(30, 0)) * 0.01"
    )


def month(timestamp: str = "date_purchase") -> str:
    """Return SQL that formats a timestamp as YYYY-MM."""
    return f"strftime({timestamp}, '%Y-%m')"


def quartile_bounds(relation: str, group_expr: str = "0") -> str:
    """Build a query for the exact quartiles and IQR bounds of `amount`, grouped by `group_expr` (aliased `grp`)."""

    def build_quantile_expr(probability: str) -> str:
        position = f"CAST((len(xs) - 1) * {probability} AS DECIMAL(18, 2))"
        low, high = (
            exact(f"xs[CAST({round_fn}({position}) AS BIGINT) + 1]", 12)
            for round_fn in ("floor", "ceil")
        )
        return f"CAST({low} + ({high} - {low}) * CAST({position} % 1 AS DECIMAL(3, 2)) AS DECIMAL(32, 14))"

    return f"""
        SELECT grp, n, {double("a")} AS q1, {double("b")} AS q3,
               {double("a - 3 * (b - a)")} AS lower_bound, {double("b + 3 * (b - a)")} AS upper_bound
        FROM (SELECT grp, len(xs) AS n, {build_quantile_expr("0.25")} AS a, {build_quantile_expr("0.75")} AS b
              FROM (SELECT {group_expr} AS grp, list(amount ORDER BY amount) AS xs FROM {relation} GROUP BY grp))"""
