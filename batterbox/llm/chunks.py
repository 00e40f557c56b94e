"""Token ids of whole texts from memorised pieces between single spaces.

The split pattern of byte-level BPE never joins what stands on both sides of a single space, so ids of the piece
between two spaces can be looked up instead of computed again. Texts where white space meets a space are the exception
and are encoded whole.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Callable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BEFORE_SPACE = tuple(c + " " for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
_RUN = re.compile(r"\s \s|\s \Z")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PieceIds(dict):
    """Ids, as little-endian unsigned 32-bit integers, of " " + piece; forgets all at ``most`` pieces."""

    def __init__(self, encode: Callable[[str], bytes], most: int = 400_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self.encode(" " + piece)
        if len(piece) <= 64:
            self[piece] = found
        return found

    def of(self, text: str) -> bytes:
        if any(pair in text for pair in _BEFORE_SPACE) and _RUN.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
