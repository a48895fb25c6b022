"""Join helpers.

A dimension side is broadcast only after its row count has been checked
against a bound; beyond the bound the planner's shuffle join is kept (and
AQE may still switch to a broadcast at run time when the side turns out
small).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a broadcast dimension: topology-derived tables
# (routes, scope members, plaza names) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def sized_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(side)`` when it has at most ``max_rows`` rows, else ``side`` unchanged.

    The check reads at most ``max_rows + 1`` rows of ``side``.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
