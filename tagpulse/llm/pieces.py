"""Encoding texts piece by piece for byte-level BPE tokenizers.

Such a tokenizer never merges across the pieces its split pattern gives, so a text's ids are
those of its pieces in a row. Words repeat, so each task keeps the ids of pieces it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import regex

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for texts of ASCII and western European letters, which the standard library splits faster.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WESTERN = re.compile(rf"[\x00-\x7f{_LETTERS}]*+")
WESTERN_PATTERN = rf" ?[{_LETTERS}]++|'(?:[stmd]|re|ve|ll)| ?[0-9]++| ?[^\s{_LETTERS}0-9]++|\s+(?!\S)|\s+"
MOST_PIECES, LONGEST_PIECE = 1_000_000, 40
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class PieceCache:
    """Turns texts into ids (little-endian unsigned 32-bit) with ``encode`` for unseen pieces.

    ``special`` maps strings that are a token of their own wherever they stand to their ids.
    Memory is bounded: a full cache starts afresh, and long pieces are not kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self.encode, self.special, self.known = encode, special, {}
        self.split_any, self.split_western = regex.compile(PATTERN).findall, re.compile(WESTERN_PATTERN, re.ASCII).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def split(self, text: str) -> list[str]:
        return self.split_western(text) if WESTERN.fullmatch(text) else self.split_any(text)

    def _pieces(self, text: str) -> list[str]:
        if not self.marks or not any(mark in text for mark in self.special):
            return self.split(text)
        return [piece for k, part in enumerate(self.marks.split(text)) for piece in ([part] if k % 2 else self.split(part))]

    def ids(self, texts: list[str]) -> list[bytes]:
        rows = [self._pieces(text) for text in texts]
        if len(self.known) > MOST_PIECES:
            self.known = {}
        if not self.known:
            self.known = {mark: id_.to_bytes(4, "little") for mark, id_ in self.special.items()}
        new = list(set().union(*rows).difference(self.known))
        found = dict(zip(new, self.encode(new)))
        if any(len(piece) > LONGEST_PIECE for piece in new):
            merged = self.known | found
            self.known |= {piece: ids for piece, ids in found.items() if len(piece) <= LONGEST_PIECE}
        else:
            merged = self.known
            merged |= found
        return [b"".join(map(merged.__getitem__, row)) for row in rows]


def special_tokens(path: str) -> dict[str, int]:
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
