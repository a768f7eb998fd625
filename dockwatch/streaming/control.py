"""Lifecycle helpers for running several streaming queries as one job."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop all queries when the block exits, even on an exception."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield


def start_all(lazy_queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Collect queries as they are started. If one fails to start, the earlier ones are stopped."""
    started = []
    with ExitStack() as cleanup_stack:
        for query in lazy_queries:
            cleanup_stack.callback(query.stop)
            started.append(query)
        cleanup_stack.pop_all()
    return started


def catch_up(queries: Sequence[StreamingQuery]) -> None:
    """Block until all available input is processed. Upstream queries must be listed first."""
    for query in queries:
        query.processAllAvailable()


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Process all available input with :func:`catch_up`, then stop the queries."""
    with stopping(queries):
        catch_up(queries)


def format_progress(query: StreamingQuery) -> str | None:
    """Summarize a query's last batch: start time, input row count, and each source's consumed and latest offsets."""
    progress = query.lastProgress
    if progress is None:
        return None
    source_offsets = "; ".join(
        f"consumed {source.endOffset} of {source.latestOffset}"
        for source in progress.sources
    )
    return f"batch {progress.batchId} at {progress.timestamp} read {progress.numInputRows} rows: {source_offsets}"


def supervise(queries: Sequence[StreamingQuery], poll_seconds: int = 1) -> None:
    """Log each query's progress until any query terminates, then stop the others. Query failures propagate."""
    last_logged = {}
    with stopping(queries):
        while not any(query.awaitTermination(poll_seconds) for query in queries):
            for query in queries:
                if (progress := format_progress(query)) != last_logged.get(query.id):
                    last_logged[query.id] = progress
                    logger.info("Query %s: %s", query.id, progress)
