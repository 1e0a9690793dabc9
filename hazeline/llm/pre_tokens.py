"""Pre-tokenization: split text into the pieces within which BPE merges are applied.

Which characters are letters or digits depends on the Unicode version. Rank files must be interpreted
as tiktoken interprets them, so characters newer than its Unicode tables are treated as unassigned.
"""

import functools
import sys
from collections.abc import Callable

import regex
import tiktoken

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_NONCHARACTER = chr(0xFFFF)


@functools.cache
def _find_unsupported_chars() -> frozenset[str]:
    """Return the characters that the ``regex`` package matches as letters or digits but tiktoken does not."""
    characters = "".join(
        regex.findall(_LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(characters).difference(
        encoding.decode(encoding.encode_ordinary(characters))
    )


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that returns all matches of ``pattern`` in a text. Executors can run it without tiktoken."""
    compiled = regex.compile(pattern)
    unsupported_chars = _find_unsupported_chars()

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return compiled.findall(text)
        masked = "".join(
            _NONCHARACTER if character in unsupported_chars else character
            for character in text
        )
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return pre_tokenize
