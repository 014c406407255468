"""Words of texts as bytes, cut exactly at the separators, in lists of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, that is what stands between spaces, tabs and line breaks; a list for about each ``BLOCK_BYTES``."""
    at = 0
    while at < len(text):
        cut = SPACE.search(text, at + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end
