"""Tables with any column names."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The operator for tables that may have columns named like its working columns, which all start with an underscore.

    Such columns of the first table go by another name while the operator runs, and get theirs back in its result.
    """
    @functools.wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        named = [a for a in (*args, *options.values()) if isinstance(a, str)]
        hidden = {c: f"column {i} {c}" for i, c in enumerate(docs.columns) if c.startswith("_") and c not in named}
        if not hidden:
            return operator(docs, *args, **options)
        return operator(docs.withColumnsRenamed(hidden), *args, **options).withColumnsRenamed({v: k for k, v in hidden.items()})

    return run
