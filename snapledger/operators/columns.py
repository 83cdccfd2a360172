"""Column selection and alignment helpers for tables with schema drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_COLUMNS = 5


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist, in the given order, or the first ``FALLBACK_COLUMNS`` columns if none do."""
    available = set(df.columns)
    return df.select(
        *[name for name in columns if name in available]
        or df.columns[:FALLBACK_COLUMNS]
    )


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, or raise a ``ValueError`` listing all that are missing."""
    available = set(df.columns)
    if missing := [name for name in columns if name not in available]:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return df.select(*columns)


def resolve_column(headers: Column, *tokens: str) -> Column:
    """Return the 1-based index of the first header containing every token (case-insensitive), or 0 if none does."""
    upper_tokens = F.array(*[F.lit(token.upper()) for token in tokens])
    matches = F.transform(
        headers,
        lambda header: F.forall(
            upper_tokens, lambda token: F.upper(header).contains(token)
        ),
    )
    return F.array_position(matches, True)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(columns: dict[str, Column], name_col: str, value_col: str) -> Column:
    """Return a generator expression that unpivots ``columns`` into ``(name_col, value_col)`` rows in a single scan."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(name_col), col.alias(value_col))
                for key, col in columns.items()
            ]
        )
    )
