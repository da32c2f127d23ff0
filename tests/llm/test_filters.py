"""Test that the filters have no false negatives and a low false positive rate."""

import numpy as np
import pytest

from talentlens.llm.filters import BloomFilter, FuseFilter

NON_MEMBER_KEYS = np.arange(10**7, 10**7 + 100_000, dtype=np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1000, 11_500, 300_000])
def test_fuse_filter(count):
    keys = np.arange(count, dtype=np.uint64)
    serialized = FuseFilter.build(np.tile(keys, 2)).to_bytes()
    restored = FuseFilter.from_bytes(serialized)
    assert restored.might_contain(keys).all()
    assert restored.might_contain(NON_MEMBER_KEYS).mean() < 0.005
    assert len(serialized) < 500 + 1.3 * count


def test_bloom_filter_shrinks_without_false_negatives():
    keys = np.arange(5000, dtype=np.uint64)
    bloom = BloomFilter(capacity=10**6)
    bloom.add(keys)
    bloom.shrink(max_bytes=1 << 30)
    assert bloom.words.nbytes <= 4 * len(keys)
    assert (
        bloom.might_contain(keys).all()
        and bloom.might_contain(NON_MEMBER_KEYS).mean() < 0.02
    )
    bloom.shrink(max_bytes=64)
    assert bloom.words.nbytes == 64 and bloom.might_contain(keys).all()
