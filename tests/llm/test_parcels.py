"""Tests for record batch serialization and multi-hop shuffle routing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockwatch.llm.arrays import RaggedArray
from dockwatch.llm.parcels import RecordBatchCodec, ShuffleRouter


@pytest.mark.parametrize(
    ("blocks", "fan_out", "hops"), [(1, 4, 1), (4, 4, 1), (5, 4, 2), (100, 5, 3)]
)
def test_routes_reach_destinations_with_bounded_fan_out_and_load(blocks, fan_out, hops):
    router = ShuffleRouter.between(blocks, fan_out)
    assert router.hops == hops
    current_blocks, destinations = np.divmod(np.arange(blocks * blocks), blocks)
    for hop in range(1, hops + 1):
        current_blocks, previous_blocks = (
            router.next_stops(current_blocks, destinations, hop),
            current_blocks,
        )
        assert (
            max(
                Counter(
                    source for source, _ in set(zip(previous_blocks, current_blocks))
                ).values()
            )
            <= fan_out
        )
        assert np.bincount(current_blocks).max() <= 2 * blocks
    assert np.array_equal(current_blocks, destinations)


def test_codec_round_trips_records_and_texts():
    codec = RecordBatchCodec(
        ShuffleRouter.between(3, 8), number=np.int64, flag=np.uint8, unset=np.uint32
    )
    texts = RaggedArray.of_bytes(pa.array(["a", "", "é"]))
    packed = codec.pack(
        0, np.array([2, 0, 2]), texts, number=np.array([-1, 2**40, 7]), flag=1
    )
    assert packed["target"].to_pylist() == [0, 2]
    *fields, unpacked_texts = codec.unpack(packed, "number", "flag", "unset", "text")
    assert [field.tolist() for field in fields] == [
        [2**40, -1, 7],
        [1, 1, 1],
        [0, 0, 0],
    ]
    assert unpacked_texts.to_binary().to_pylist() == [b"", b"a", "é".encode()]
    assert [
        len(field) for field in codec.unpack(packed.slice(0, 0), "number", "text")
    ] == [0, 0]
