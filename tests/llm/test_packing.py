import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tabwright.llm.kernels.packing import pack, pack_sorted, unpack, unpack_sorted


@pytest.mark.parametrize(
    ("there", "back"), [(pack, unpack), (pack_sorted, unpack_sorted)]
)
@settings(max_examples=200)
@given(runs=st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted)))
@example(runs=[])
@example(
    runs=[[], [0, 127, 128, 2**63 - 1, 2**63, 2**64 - 1], [], [2**64 - 1], [0, 0], []]
)
def test_packed_runs_round_trip_after_reordering(there, back, runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    packed = there(values, np.array([len(run) for run in runs], np.int64))
    unpacked, lengths = back(pa.chunked_array([packed[1:], packed[:1]]))
    rotated_runs = runs[1:] + runs[:1]
    assert unpacked.tolist() == [value for run in rotated_runs for value in run]
    assert lengths.tolist() == [len(run) for run in rotated_runs]


def test_pack_sorted_encodes_small_deltas_in_one_byte():
    packed = pack_sorted(np.array([300, 301, 428], np.uint64), np.array([3]))
    assert packed.to_pylist() == [b"\xac\x02\x01\x7f"]
