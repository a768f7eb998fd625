"""Cache encoded chunks across batches, since most words in a batch also occur in earlier ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockwatch.llm.arrays import RaggedArray

MAX_CACHE_BYTES = 24 << 20

_EMPTY_CACHE = pa.array([], pa.binary()), RaggedArray(
    np.empty(0, np.int32), np.zeros(1, np.int64)
)


class ChunkCache:
    """A cache of token ids keyed by chunk. It is cleared when it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._known = _EMPTY_CACHE

    def ids_of(
        self, chunks: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of ``chunks``, which must be distinct. Only cache misses are passed to ``encode``."""
        cached_chunks, ids = self._known
        input_indices = (
            pc.index_in(cached_chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(cached_chunks) + np.arange(len(misses))
            new_chunks = chunks.take(misses)
            new_ids = encode(new_chunks)
            cached_chunks = pa.concat_arrays([cached_chunks, new_chunks])
            offsets = np.append(ids.offsets[:-1], len(ids.values) + new_ids.offsets)
            ids = RaggedArray(np.append(ids.values, new_ids.values), offsets)
            within_limit = (
                cached_chunks.nbytes + ids.values.nbytes + offsets.nbytes
                <= self._max_bytes
            )
            self._known = (cached_chunks, ids) if within_limit else _EMPTY_CACHE
        return ids.take(cache_indices)


@lru_cache(maxsize=2)
def process_memo(codec_id: str, allow_special: bool) -> ChunkCache:
    """Return the process-wide cache for these settings. It persists across tasks, which each get their own codec copy."""
    return ChunkCache()
