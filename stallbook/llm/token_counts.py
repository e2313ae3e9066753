"""Count BPE tokens without materializing the token sequence.

Most pre-tokens are complete vocabulary entries. However, an entry does not always encode to a
single token, because the merge rules may never produce it. Each entry is therefore encoded once up
front, and only those verified to yield one token take the fast path. The rest go through BPE.
"""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stallbook.llm.corpus import sanitized_text
from stallbook.llm.pretokens import PreTokenizer
from stallbook.llm.workers import Memo, make_row_udf

# Byte-level vocabularies map these bytes to themselves, and the rest in order starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - _PRINTABLE_BYTES))
}


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, in a single pass without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that
    appears in the text counts as one. Null and empty texts count as 0. Each row is counted
    independently of its id and without truncation. Empty input returns no rows.
    """
    count_udf = make_row_udf(
        docs.sparkSession, TokenCounter.count, "bigint", TokenCounter(tokenizer_file)
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitized_text()).cast("bigint"),
            "n_tokens": count_udf(sanitized_text()),
        }
    )


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        _require_plain_byte_level(json.loads(tokenizer.to_str()))
        self._model = tokenizer.model
        self._split = PreTokenizer()
        self._lengths = Memo(self.merged_length)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        entries = (
            tokenizer.decoder.decode([entry]) for entry in tokenizer.get_vocab(False)
        )
        self.whole_tokens = frozenset(
            text for text in entries if self.merged_length(text) == 1
        )

    def count(self, text: str) -> int:
        segments = self._special.split(text)
        total = len(segments) - 1
        whole_tokens = self.whole_tokens
        for pretokens in map(self._split, segments):
            to_encode = [
                pretoken for pretoken in pretokens if pretoken not in whole_tokens
            ]
            total += (
                len(pretokens)
                - len(to_encode)
                + sum(map(self._lengths.__getitem__, to_encode))
            )
        return total

    def merged_length(self, pretoken: str) -> int:
        """Return the number of tokens in a pre-token after applying BPE merges."""
        byte_encoded = (
            pretoken.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return len(self._model.tokenize(byte_encoded))


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
