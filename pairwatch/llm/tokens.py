"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairwatch.llm.texts import text_function

PIECES = "pieces array<struct<piece int, start long, length int, ids binary>>"
END_ID = 0

# How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokenizer files write a byte as its Latin-1 character if that is visible, and the others, in
# order, as the characters from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _VISIBLE} | {
    chr(0x100 + i): b for i, b in enumerate(sorted(set(range(0x100)) - set(_VISIBLE)))}


def encoding_parts(name: str, tokenizer: str) -> dict:
    """What ``tiktoken.Encoding`` needs of a byte-level BPE in the ``tokenizers`` JSON format.

    The ids of its vocabulary must follow the order of its merges.  tiktoken then gives the
    same ids as the tokenizers library, several times faster.
    """
    definition = json.loads(tokenizer)
    special = {token["content"]: token["id"] for token in definition["added_tokens"]}
    ranks = {bytes(_BYTES[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in special}
    return {"name": name, "pat_str": _SPLIT, "mergeable_ranks": ranks, "special_tokens": special}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece of every document.

    A document is the ids of its whole text (null: empty) and an end id, each written as a
    little-endian unsigned 32-bit number.  One longer than ``capacity`` is cut; all its pieces
    but the first are full.  Only the driver reads the tokenizer's file.

    tiktoken gives up on texts with about a million spaces in a row; the tokenizers library
    encodes those.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    parts = encoding_parts(tokenizer_path, tokenizer)

    def make():
        encoding = tiktoken.Encoding(**parts)
        fallback = cache(lambda: Tokenizer.from_str(tokenizer))

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(fallback().encode(text, add_special_tokens=False).ids)

        def cut(data: bytes):
            ids = encode(data.decode()).astype("<u4").tobytes()
            ids += END_ID.to_bytes(4, "little")
            total = len(ids) // 4
            bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
            return ([{"piece": i, "start": a, "length": b - a, "ids": ids[4 * a:4 * b]}
                     for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))],)

        return cut

    pieces = F.explode(text_function(make, PIECES)(docs["text"])["pieces"])
    return docs.select("doc_id", pieces.alias("p")).select("doc_id", "p.*")
