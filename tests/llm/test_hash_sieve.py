import numpy as np
import pytest

from stallbook.llm import hash_sieve


@pytest.mark.parametrize("max_bits", [1024, hash_sieve.MAX_BITS])
def test_no_false_negatives_even_when_saturated(spark, monkeypatch, max_bits):
    monkeypatch.setattr(hash_sieve, "MAX_BITS", max_bits)
    hashes_df = spark.range(2000).selectExpr("xxhash64(id) AS hash")
    bloom_filter = hash_sieve.HashSieve.of(hashes_df, "hash")
    assert 8 * bloom_filter.words.nbytes <= max_bits
    assert bloom_filter.may_hold(
        np.array([row.hash for row in hashes_df.collect()])
    ).all()
