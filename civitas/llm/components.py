"""Connected components whose tables are written like those of the other corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civitas.llm.tables import stored
from civitas.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has an edge ``a``, ``b``."""
    return components.connected_components(edges, stored)
