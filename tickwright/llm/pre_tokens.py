"""Regex pre-tokenization for byte-level BPE.

Which characters a pattern treats as letters or digits depends on the regex engine's Unicode
version. Rank files target tiktoken, so characters known only to the `regex` package are treated as
unassigned when splitting. Otherwise the token ids would differ from those used at inference time.
"""

import sys
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED_CHAR = "\ufdd0"


class PatternSplitter:
    """Splits texts into regex matches, treating `masked_chars` as unassigned code points."""

    def __init__(self, pattern: str, masked_chars: str = ""):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing groups")
        self._masks = dict.fromkeys(map(ord, masked_chars), _UNASSIGNED_CHAR)
        self._needs_mask = f"[{_UNASSIGNED_CHAR}{masked_chars}]"

    def split(self, texts: pa.Array) -> pa.ListArray:
        mask_flags = pc.match_substring_regex(texts, self._needs_mask).to_pylist()
        matches = [
            self._split_masked(text) if needs_mask else self._pattern.findall(text)
            for text, needs_mask in zip(texts.to_pylist(), mask_flags)
        ]
        return pa.array(matches, pa.list_(pa.string()))

    def _split_masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]


@cache
def too_new_characters() -> str:
    """Return the characters assigned in the Unicode version of `regex` but not of tiktoken."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", all_chars)
    # With only single-byte tokens, an encoding just filters out what its pattern doesn't match.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(unassigned_filter.encode_ordinary(assigned_chars)).decode()
