"""Station feed ingestion: parse raw feed responses and publish snapshot messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import timestamp_literal
from dockwatch.operators import feeds
from dockwatch.operators.snapshots import build_poll_messages
from dockwatch.plans.quarantine import Quarantine
from dockwatch.schemas import REJECTED_RESPONSES, UNMATCHED_STATUS
from dockwatch.scratch import staged
from dockwatch.sources.topics import Topic

# Upper bound on the time between a poll's first and last response.
MAX_POLL_DURATION = timedelta(hours=1)


def filter_polls_since(responses: DataFrame, since: datetime) -> DataFrame:
    """Return complete polls with any response at or after ``since``. Input must include a ``MAX_POLL_DURATION`` lookback."""
    recent_poll_keys = responses.filter(
        F.col("fetched_at") >= timestamp_literal(since)
    ).select(*feeds.POLL_KEYS)
    return responses.join(recent_poll_keys, list(feeds.POLL_KEYS), "left_semi")


def ingest_feeds(
    responses: DataFrame,
    registry: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    corrected: bool = False,
) -> None:
    """Publish one message per city and poll, and quarantine rejected responses and unmatched status records.

    An invalid response affects only its own records. ``responses`` must not contain partial polls.
    """
    with staged(
        feeds.feed_records(responses, registry, corrected=corrected), "feed-records"
    ) as records:
        quarantine.add(REJECTED_RESPONSES, records.filter(~feeds.is_accepted()))
        quarantine.add(UNMATCHED_STATUS, feeds.unmatched_status(records))
        topic.publish(build_poll_messages(records))
