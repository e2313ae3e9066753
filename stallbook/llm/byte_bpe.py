"""Byte-level BPE encoding and decoding using a rank file in ``tiktoken`` format.

Each pre-token is first looked up in the vocabulary with a minimal perfect hash. On a miss, its
bytes form a linked list and a heap merges adjacent pairs in rank order, which takes O(n log n)
time for a pre-token of any length.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per document,
the format that training data loaders memory-map.
"""

import struct
from base64 import b64decode
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import sanitized_text
from stallbook.llm.perfect_hash import PerfectHash
from stallbook.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from stallbook.llm.workers import Memo, make_row_udf

ID_TYPE = np.dtype("<u4")


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._ranks = dict(ranks)
        self._hash = PerfectHash(ranks)
        self._slots = sorted(ranks.items(), key=lambda entry: self._hash.slot(entry[0]))
        self._split = PreTokenizer(pattern)
        self._encoded = Memo(self._encode_pretoken)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._encoded.__getitem__, self._split(text)))

    def _encode_pretoken(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        token, rank = self._slots[self._hash.slot(piece)]
        ranks = [rank] if token == piece else self._merge(piece)
        return struct.pack(f"<{len(ranks)}I", *ranks)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains.

        Each linked list node is identified by its start offset and points to the adjacent offsets.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_offset = list(range(1, size + 1))
        prev_offset = list(range(-1, size))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(piece[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if next_offset[left] != right or next_offset[right] != end:
                continue
            next_offset[left], next_offset[right], prev_offset[end] = end, -1, left
            if left:
                prev_start = prev_offset[left]
                if (rank := get_rank(piece[prev_start:end])) is not None:
                    heappush(heap, (rank, prev_start, left, end))
            if end < size:
                next_end = next_offset[end]
                if (rank := get_rank(piece[left:next_end])) is not None:
                    heappush(heap, (rank, left, end, next_end))

        ranks, start = [], 0
        while start < size:
            ranks.append(get_rank(piece[start : next_offset[start]]))
            start = next_offset[start]
        return ranks


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and add ``token_ids`` and ``n_tokens``, without a shuffle.

    There are no special tokens. Null and empty texts produce no ids. Each row is encoded
    independently and without truncation, regardless of its id. Empty input yields empty output.
    """
    encode_udf = make_row_udf(
        docs.sparkSession, Vocabulary.encode, "binary", vocabulary
    )
    num_tokens = (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    return docs.withColumn("token_ids", encode_udf(sanitized_text())).withColumn(
        "n_tokens", num_tokens
    )


def decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    Null ids decode to empty bytes. Truncated or out-of-vocabulary ids yield null.
    """
    return df.withColumn("decoded", _decoded_bytes(df, vocabulary))


def with_round_trip_digests(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add SHA-256 digests of ``token_ids`` and of the decoded bytes.

    The decoded digest equals that of the original text, so ids stored without it can be verified.
    """
    decoded_digest = F.sha2(_decoded_bytes(df, vocabulary), 256)
    return df.withColumns(
        {"ids_sha256": F.sha2("token_ids", 256), "decoded_sha256": decoded_digest}
    )


def _decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> Column:
    return make_row_udf(df.sparkSession, _decode, "binary", vocabulary.tokens)(
        "token_ids"
    )


def _decode(tokens: pa.BinaryArray, ids: bytes | None) -> bytes | None:
    if not ids:
        return b""
    try:
        pieces = tokens.take(np.frombuffer(ids, ID_TYPE))
    except (IndexError, ValueError):
        return None
    _, _, data_buffer = pieces.buffers()
    return (
        None
        if pieces.null_count
        else data_buffer[: pieces.total_values_length].to_pybytes()
    )
