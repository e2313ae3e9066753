"""Minimal perfect hashing of a fixed set of byte strings, using hash-and-displace."""

from collections.abc import Collection
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n distinct keys to unique slots in [0, n). Unknown keys map to an arbitrary slot.

    A first-level hash partitions the keys into n buckets, which are processed largest first. For a
    multi-key bucket, seeds are tried until one maps every key to a distinct free slot. A single-key
    bucket stores its slot directly.
    """

    def __init__(self, keys: Collection[bytes]):
        self._size = len(keys)
        self._seeds = [0] * self._size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % self._size, []).append(key)

        free_slots = set(range(self._size))
        for i, bucket in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
            self._seeds[i] = (
                ~free_slots.pop()
                if len(bucket) == 1
                else self._place(bucket, free_slots)
            )

    def slot(self, key: bytes) -> int:
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def _place(self, bucket: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                free_slots -= slots
                return seed
