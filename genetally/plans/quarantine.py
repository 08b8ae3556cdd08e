"""Quarantine invalid input so that it neither fails the job nor gets dropped silently."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from genetally.cluster import collect_bounded
from genetally.errors import RejectedInputError
from genetally.rejection import RejectionReason
from genetally.sources.store import UNPARTITIONED, StoredTable

log = logging.getLogger(__name__)

_MAX_EXAMPLES = 5


def quarantine(
    rejected: DataFrame,
    table: StoredTable,
    chromosomes: Sequence[str] = UNPARTITIONED,
    *,
    strict: bool = False
) -> dict[str, int]:
    """Overwrite the table's "rejected" part with `rejected` and return the row count per `reason`.

    With `strict`, raise `RejectedInputError` if there are any rows. They are written first so they can be inspected.
    """
    table.write({"rejected": rejected}, chromosomes, by_chrom=False)
    quarantined = table.read("rejected", chromosomes)
    counts = dict(
        sorted(
            collect_bounded(
                quarantined.groupBy("reason").count(),
                len(RejectionReason),
                "reasons for rejection",
            )
        )
    )
    if counts:
        location = table.location(chromosomes[0])
        if strict:
            raise RejectedInputError(
                counts,
                location,
                quarantined.drop("line_text", "info_vep").take(_MAX_EXAMPLES),
            )
        log.warning(
            "Quarantined %d input rows %s in %s", sum(counts.values()), counts, location
        )
    return counts
