"""Find the few short seeds that can start a match, shuffling only eight bytes per word.

Each seed occurrence is packed into a 64-bit record. From the most significant bit, it holds the
fingerprint (the seed's low 31 bits), an ``is_open`` flag and the preceding word's hash. Records are
bucketed by the seed's high bits and shuffled as binary blocks in the ``marks`` column. Seeds with
the same bucket and fingerprint collide, which can cause false positives but never false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.llm.fuzzy_repeats import FuzzySearch
from stallbook.llm.workers import ship_library

SEED_BATCH_SIZE = 1 << 19
SEEDS_PER_BUCKET = 1 << 18


def find_candidate_seeds(
    docs: DataFrame, n_words: int, fuzzy: FuzzySearch
) -> DataFrame:
    """Return the ``fingerprint`` of each repeated seed that can start a match.

    A seed qualifies if at least one occurrence is open, and either its preceding words differ or
    an occurrence has no preceding word.

    Args:
        docs: One row per text, with its packed ``words`` and the ranges of its ``known`` passages.
        n_words: Total word count of ``docs``. Only used to choose the number of buckets.
    """
    ship_library(docs.sparkSession.sparkContext)
    partition_seeds = partial(
        _partition_seed_marks, fuzzy, n_words // SEEDS_PER_BUCKET + 1
    )
    return (
        docs.select("words", "known")
        .mapInArrow(partition_seeds, "bucket bigint, marks binary")
        .groupBy("bucket")
        .applyInArrow(_candidates, "fingerprint bigint")
    )


def _partition_seed_marks(
    fuzzy: FuzzySearch, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_seeds = [], 0
    for batch in batches:
        for doc_seeds in filter(
            None, map(fuzzy.seeds, *(c.to_pylist() for c in batch.columns))
        ):
            buffer.append(doc_seeds)
            n_seeds += len(doc_seeds[0])
            if n_seeds >= SEED_BATCH_SIZE:
                yield _pack_bucket_blocks(buffer, n_buckets)
                buffer, n_seeds = [], 0
    if buffer:
        yield _pack_bucket_blocks(buffer, n_buckets)


def _pack_bucket_blocks(
    seed_arrays: list[tuple[np.ndarray, ...]], n_buckets: int
) -> pa.RecordBatch:
    seeds, is_open, prev_words = map(np.concatenate, zip(*seed_arrays))
    seeds = seeds.view(np.uint64)
    records = seeds << 33 | is_open.astype(np.uint64) << 32 | prev_words.view(np.uint32)
    buckets = ((seeds >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = records.argsort()
    order = order[buckets[order].argsort(kind="stable")]
    records, buckets = records[order], buckets[order]

    # Only the first and last record per seed and open flag are needed downstream. Dropping the rest
    # keeps a hot seed from skewing its bucket.
    key_changed = (records[1:] >> 32 != records[:-1] >> 32) | (
        buckets[1:] != buckets[:-1]
    )
    is_boundary = np.append(True, key_changed) | np.append(key_changed, True)
    bucket_ids, starts = np.unique(buckets[is_boundary], return_index=True)
    blocks = [block.tobytes() for block in np.split(records[is_boundary], starts[1:])]
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), "marks": blocks})


def _candidates(bucket: pa.Table) -> pa.Table:
    records = np.sort(np.frombuffer(b"".join(bucket["marks"].to_pylist()), np.uint64))
    fingerprints = records >> 33
    prev_words = records.astype(np.uint32)
    first_idx = np.append(True, fingerprints[1:] != fingerprints[:-1]).nonzero()[0]
    last_idx = np.append(first_idx[1:], len(records)) - 1
    min_prev, max_prev = (
        op.reduceat(prev_words, first_idx) for op in (np.minimum, np.maximum)
    )
    is_open = (records[last_idx] >> 32) & 1 == 1
    is_candidate = (
        (last_idx > first_idx) & is_open & ((min_prev != max_prev) | (min_prev == 0))
    )
    return pa.table(
        {"fingerprint": fingerprints[first_idx[is_candidate]].astype(np.int64)}
    )
