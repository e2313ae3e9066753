"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently."""

import os
import re
import sys
import unicodedata
from functools import cache
from itertools import groupby

import regex
from tokenizers.pre_tokenizers import ByteLevel

# The standard GPT-2 split pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class PreTokenizer:
    """Splits text the same way as the tokenizer libraries, even if their Unicode tables are older.

    The pattern must have no capturing groups.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _letters_unknown_to_tokenizers()

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self._too_new.search(text):
            return self._pattern.findall(text)
        masked = self._too_new.sub(_NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


@cache
def _letters_unknown_to_tokenizers() -> re.Pattern:
    """Build a regex matching the letters and digits that ``tokenizers`` treats as punctuation."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    is_alphanumeric = regex.compile(r"[\p{L}\p{N}]").match
    unknown = [
        ord(character)
        for character in filter(is_alphanumeric, map(chr, range(sys.maxunicode + 1)))
        if unicodedata.category(character) == "Cn"
        and len(pre_tokenizer.pre_tokenize_str(f"!{character}")) == 1
    ]
    runs = [
        list(run)
        for _, run in groupby(enumerate(unknown), lambda pair: pair[1] - pair[0])
    ]
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    # The first character class is a cheap prefilter that rejects nearly all text.
    return re.compile(rf"[^\x00-\xff](?<=[{ranges}{_NONCHARACTER}])")
