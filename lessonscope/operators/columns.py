"""Column selection by name, ignoring letter case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_any_case(df: DataFrame, names: Sequence[str], schema: str | None = None
                    ) -> DataFrame:
    """Columns of ``df`` matched to ``names`` ignoring letter case, named in lower case.

    With ``schema`` (``"name type, ..."``), each column is also cast to its
    type, so text read from a file becomes typed; other columns, such as a
    leftover index column, are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = dict(part.split() for part in schema.split(", ")) if schema else {}
    picked = []
    for name in names:
        column = F.col(f"`{by_lower[name.lower()]}`")
        if name.lower() in types:
            column = column.cast(types[name.lower()])
        picked.append(column.alias(name.lower()))
    return df.select(*picked)
