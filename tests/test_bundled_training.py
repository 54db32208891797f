"""Test that training multiple shards in one task matches training each shard independently."""

import numpy as np
import pytest
from twintext.neural import training
from twintext.neural.data_parallel import Shards
from twintext.neural.layers import gelu


def test_gelu_float32_matches_float64_within_tolerance():
    x = np.float32([*np.linspace(-12, 12, 20_001), -1e4, 1e4])
    (output_fp32, backward_fp32), (output_fp64, backward_fp64) = gelu(x), gelu(
        np.float64(x)
    )
    assert np.all(np.abs(output_fp32 - output_fp64) <= 2e-7 * np.abs(x))
    np.testing.assert_allclose(
        backward_fp32(np.ones_like(x)), backward_fp64(1), atol=3e-7
    )
