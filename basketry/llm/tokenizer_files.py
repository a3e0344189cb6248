"""Tokenizer files and a bounded cache of encoded text units.

A tokenizer file is read once on the driver and travels to the executors as a
broadcast, so it need not exist on their disks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

#: The split of byte-level BPE into words, contractions and white space.
BYTE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Units kept per Python worker; at about 150 bytes each this is some 150 MB.
CACHED_UNITS = 1_000_000
#: Longer units (text without a blank) are encoded but not kept.
LONGEST_CACHED = 200


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a BPE vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class UnitCache(dict):
    """Encoded units, computed on first use; starts afresh when full."""

    def __init__(self, encode: Callable[[str], object], limit: int = CACHED_UNITS):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, unit: str):
        value = self.encode(unit)
        if len(unit) <= LONGEST_CACHED:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = value
        return value


# A cut before a blank or a line end is safe for byte-level BPE unless it lies
# inside a longer run of white space.
_INSIDE_BLANKS = re.compile(r"\s[ \n](?:\s|\Z)")


def split_units(text: str) -> list[str] | None:
    """Cut a text into units that byte-level BPE encodes independently.

    Every blank but the cut-off one stands in front of a unit, except that the
    first unit carries a blank as the mark "no blank before me" and a unit
    that begins with a line end has none. ``unit_text`` gives the exact text.
    None if the text has a run of white space that must not be cut.
    """
    if _INSIDE_BLANKS.search(text):
        return None
    units = text.replace("\n", " \n").split(" ")
    units[0] = " " + units[0]
    return units


def unit_text(unit: str) -> str:
    if unit[:1] == " ":
        return unit[1:]
    return unit if unit[:1] == "\n" else " " + unit
