"""Array expressions that stay in generated code, which lambda functions do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

_NON_INT_SENTINEL = 2**32


def has_no_nulls(ints: Column) -> Column:
    """Whether an ``array<int>`` is neither null nor holds a null.

    Searching for a value that cannot occur answers null exactly when a null was met.
    """
    return array_contains(ints, lit(_NON_INT_SENTINEL)).isNotNull()
