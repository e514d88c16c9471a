"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamperscope.session import checkpoint_root

#: Largest number of rows a side may have to be broadcast. A per-window
#: statistics row is well under 200 bytes, so this keeps a broadcast side
#: below about 40 MB.
BROADCAST_MAX_ROWS = 200_000


def sized_for_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The side is computed once into a reliable checkpoint (in the shared
    checkpoint folder), which cuts its lineage and makes the count cheap.
    Deciding before the join is planned means the large side is never
    shuffled when the small side qualifies. A side that is larger is
    returned unmarked and joins by shuffle (sort-merge, or whatever adaptive
    execution picks at run time).
    """
    checkpoint_root(small.sparkSession)
    frozen = small.checkpoint(eager=True)
    rows = frozen.limit(max_rows + 1).count()
    return F.broadcast(frozen) if rows <= max_rows else frozen
