"""Filter predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*column_names: str) -> Column:
    """Return true if all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))
