"""Cutting text where a byte-level BPE tokenizer cuts it before merging bytes."""

from __future__ import annotations

import base64
import os

import regex

# The published split pattern of the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PIECES = regex.compile(SPLIT_PATTERN)
# A blank between other white space, or at the end of it, does not start a piece for sure.
UNSURE = regex.compile(r"\s \s|\s \Z")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank (also the id) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sure_units(text: str) -> list[str]:
    """Cut ``text`` into units that are encoded the same alone as in the text.

    A piece always starts at a blank with a visible character on either side, whatever
    stands further off. Texts with longer white space are cut at every piece instead.
    """
    if UNSURE.search(text):
        return PIECES.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + unit for unit in rest]] if first else [" " + unit for unit in rest]
