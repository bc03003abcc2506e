"""Byte-level BPE encoding and decoding with the tiktoken library.

The vocabulary is a local rank file.  Long texts are cut at places where the
split pattern always starts a new match, so that the pieces give the same ids
as the whole text while the tokenizer holds little at a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are split before ranks are applied.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# Characters encoded at once, at least; a piece ends at the next safe boundary.
PIECE = 50_000

# A space between two visible ASCII characters starts a match whatever stands
# around it: no alternative of the pattern continues from a visible character
# into a space, and none looks back.
SAFE_BOUNDARY = re.compile(r"(?<=[!-~])(?= [!-~])")

# White space this long is encoded apart: the library's splitter steps back
# through a run one character at a time and gives up on very long ones.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def rank_bytes(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's contents, read where the job is planned and sent with it; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents, built once per Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def pieces(text: str, size: int = PIECE) -> list[str]:
    """``text`` cut at safe boundaries into pieces of at least ``size`` characters; whole where it has none."""
    cuts = [0]
    while len(text) - cuts[-1] > size and (found := SAFE_BOUNDARY.search(text, cuts[-1] + size)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def token_ids(text: str, ranks: bytes) -> Iterator[int]:
    """The ids of a text, those of a whole match for its very long white space.

    In front of a visible character the last sign of a run belongs to what follows.
    """
    tokenizer, start = encoding(ranks), 0
    for space in LONG_SPACE.finditer(text) if len(text) > PIECE else ():
        end = space.end() - (space.end() < len(text))
        yield from chain.from_iterable(map(tokenizer.encode_ordinary, pieces(text[start : space.start()])))
        yield from encoding(ranks, r"\s+").encode_ordinary(text[space.start() : end])
        start = end
    yield from chain.from_iterable(map(tokenizer.encode_ordinary, pieces(text[start:])))


def _encoded(texts: pa.Array, ranks: bytes) -> pa.Array:
    ids = (np.fromiter(token_ids(text.as_py() or "", ranks), "<u4").tobytes() for text in texts)
    return pa.array(ids, pa.binary(), size=len(texts))


def _decoded(ids: pa.Array, ranks: bytes) -> pa.Array:
    content = (encoding(ranks).decode_bytes(np.frombuffer(tokens.as_py() or b"", "<u4").tolist()) for tokens in ids)
    return pa.array(content, pa.binary(), size=len(ids))


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers; null and empty texts have none."""
    return F.arrow_udf(lambda texts: _encoded(texts, ranks), "binary")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that ``encode`` saw.  They stay bytes: a token may end inside a character."""
    return F.arrow_udf(lambda tokens: _decoded(tokens, ranks), "binary")(ids)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """A struct of ``ids`` and ``decoded``, as ``encode`` and ``decode`` give them, from encoding each text once."""

    @F.arrow_udf("ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, ranks)
        return pa.StructArray.from_arrays([ids, _decoded(ids, ranks)], ["ids", "decoded"])

    return both(text)
