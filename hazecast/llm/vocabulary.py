"""Byte-level vocabularies in tiktoken's rank file format."""

import base64
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import regex
import tiktoken

from hazecast.llm.arrays import runs

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

# A private-use character, which no Unicode version will classify as a letter or a number.
_NON_LETTER_SENTINEL = chr(0xE000)


def _build_encoding(ranks: Mapping[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token IDs, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not SINGLE_BYTES.keys() <= self.ranks.keys():
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only the machine that submits the job needs the file.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def to_tiktoken(self) -> tiktoken.Encoding:
        return _build_encoding(self.ranks, self.pattern)

    def split(self, text: str) -> list[str]:
        """Split text into pieces at exactly the same boundaries as tiktoken."""
        masked = self._newer_letters.sub(_NON_LETTER_SENTINEL, text)
        if masked == text:
            return self._splitter.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]

    @cached_property
    def _splitter(self) -> "regex.Pattern":
        return regex.compile(self.pattern)

    @cached_property
    def _newer_letters(self) -> re.Pattern:
        """Pattern for letters and numbers in ``regex``'s Unicode version but not in tiktoken's."""
        alnum = r"[\p{L}\p{N}]"
        regex_chars = "".join(
            regex.findall(f"{alnum}+", "".join(map(chr, range(0x40000))))
        )
        tiktoken_chars = bytes(
            _build_encoding(SINGLE_BYTES, alnum).encode_ordinary(regex_chars)
        ).decode()
        codepoints = np.array(
            sorted(map(ord, {*regex_chars, _NON_LETTER_SENTINEL} - set(tiktoken_chars)))
        )
        starts, lengths = runs(codepoints - np.arange(len(codepoints)))
        ranges = "".join(
            f"{chr(p)}-{chr(p + n - 1)}" for p, n in zip(codepoints[starts], lengths)
        )
        return re.compile(
            f"[{chr(codepoints[0])}-{chr(codepoints[-1])}](?<=[{ranges}])"
        )
