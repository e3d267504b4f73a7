"""Expressions for instrument codes and sector names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, replace, trim

from candlemill.settings import EXCHANGE_SUFFIX, UNKNOWN_SECTOR


def normalize_ticker(ticker: Column | str = "ticker") -> Column:
    """Trim spaces from the ticker and return null if it is empty. Case and tabs are preserved."""
    return nullif(trim(ticker), lit(""))


def symbol_to_ticker(
    symbol: Column | str = "symbol", suffix: str = EXCHANGE_SUFFIX
) -> Column:
    """Remove every occurrence of the exchange suffix from the provider's symbol."""
    return replace(symbol, lit(suffix), lit(""))


def sector_or_unknown(sector: Column | str = "sector") -> Column:
    """Replace a null sector with ``UNKNOWN_SECTOR``."""
    return coalesce(sector, lit(UNKNOWN_SECTOR))


def sql_in_predicate(expression: str, values: Iterable[int | str | None]) -> str:
    """Build a SQL ``IN`` predicate over integers or ISO dates. A ``None`` value matches null.

    Spark parses this much faster than it builds a long list of literal columns.
    """
    values = set(values)
    literals = [
        f"DATE '{v}'" if isinstance(v, str) else f"{v:d}"
        for v in sorted(values - {None})
    ]
    predicate = f"{expression} IN ({', '.join(literals)})" if literals else "false"
    return (
        f"({predicate} OR {expression} IS NULL)" if None in values else f"({predicate})"
    )
