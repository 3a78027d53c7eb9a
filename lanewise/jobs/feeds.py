"""Track which days of a change feed have not yet been applied to a table.

Updates are batched by the date they were received. A table's commit metadata records a digest for
each applied day, so a day becomes pending again if it receives more updates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, to_date, xxhash64

from lanewise.functions.rounding import exact
from lanewise.sources.warehouse import CommitMetadata


class PendingDays(NamedTuple):
    """A feed's pending ``days``, oldest first, and their commit metadata (``notes``) in order."""

    feed: DataFrame
    days: list[dt.date]
    notes: dict[str, str]

    @property
    def updates(self) -> DataFrame:
        return self.feed.filter(to_date("received_at").isin(self.days))

    def in_steps(self, batch_size: int) -> Iterator[PendingDays]:
        """Yield the pending days in batches of at most ``batch_size``."""
        metadata_items = list(self.notes.items())
        for start in range(0, len(self.days), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield PendingDays(
                self.feed, self.days[batch_slice], dict(metadata_items[batch_slice])
            )


def find_pending_days(
    feed: DataFrame, feed_name: str, metadata: CommitMetadata
) -> PendingDays:
    """Find the days whose digest is missing from the commit ``metadata`` or has changed."""
    digest = concat_ws(":", count("*"), F.sum(exact(xxhash64("update_id"))))
    digests = dict(sorted(feed.groupBy(to_date("received_at")).agg(digest).collect()))
    days = [
        day for day in digests if metadata.get(f"{feed_name} {day}") != digests[day]
    ]
    return PendingDays(feed, days, {f"{feed_name} {day}": digests[day] for day in days})
