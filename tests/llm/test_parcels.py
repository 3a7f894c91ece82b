import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from meterproof.llm.parcels import pack, pack_ids, unpack, unpack_ids


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
@example([[], [0, 0, 127, 255], [], [-(2**63), 2**63 - 1, -1], []])
def test_pack_unpack_round_trips_reordered_payloads(values_by_bucket):
    bucket_ids = np.arange(len(values_by_bucket)) * 3
    values = np.array(sum(values_by_bucket, []), np.int64)
    buckets = np.repeat(bucket_ids, list(map(len, values_by_bucket)))

    def reverse_and_prepend_nulls(payloads):
        return pa.chunked_array([pa.nulls(2, pa.binary()), payloads[::-1]])

    expected = sum(reversed(values_by_bucket), [])
    assert (
        unpack(
            reverse_and_prepend_nulls(pack(values, buckets, bucket_ids)), np.int64
        ).tolist()
        == expected
    )
    assert (
        unpack_ids(
            reverse_and_prepend_nulls(pack_ids(values, buckets, bucket_ids))
        ).tolist()
        == expected
    )


def test_large_ids_with_small_deltas_use_one_byte_per_delta():
    (payload,) = pack_ids(
        2**60 + 100 * np.arange(1000), np.zeros(1000, int), np.zeros(1, int)
    )
    assert len(payload.as_py()) == 9 + 999
