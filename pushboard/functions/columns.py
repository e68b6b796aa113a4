"""References to columns by their exact names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """``name`` in back quotes, as Spark reads names that hold dots, blanks or back quotes."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column of that name, whatever characters it holds."""
    return F.col(quoted(name))


def unused_prefix(names: list[str]) -> str:
    """Underscores with which none of ``names`` begins, for helper columns beside them."""
    prefix = "_"
    while any(name.startswith(prefix) for name in names):
        prefix += "_"
    return prefix
