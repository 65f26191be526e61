"""Token counts of whole texts under a byte-level BPE tokenizer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrecon.llm.encoding import BATCH_BYTES, PieceEncoder, batches_by_size, read_definition

# Unicode's White_Space characters, which the tokenizer's split pattern calls \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SAFE_BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def split_long(text: str, limit: int = BATCH_BYTES) -> Iterator[str]:
    """Parts of about ``limit`` characters, cut only between a word and the white space after it.

    The tokenizer never joins characters across such a place, so the parts'
    token counts add up to the text's.
    """
    start = 0
    while len(text) - start > limit:
        cut = SAFE_BOUNDARY.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _length_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition, len)


def count_tokens(texts: list[str | None], definition: str) -> list[int]:
    """Tokens of each text; a missing text has none."""
    encoder = _length_encoder(definition)
    counts = [0] * len(texts)
    parts = ((row, part) for row, text in enumerate(texts) if text for part in split_long(text))
    for batch in batches_by_size(parts, size=lambda part: len(part[1])):
        pieces = [PIECE.findall(part) for _, part in batch]
        length = encoder.lookup(piece for found in pieces for piece in found)
        for (row, _), found in zip(batch, pieces, strict=True):
            counts[row] += sum(map(length, found))
    return counts


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens in ``text`` as the tokenizer of ``tokenizer_file`` gives them.

    No begin, end or padding tokens are added; special tokens spelt out in a
    text count as the tokenizer's default has it. NULL and '' have 0 tokens.
    Only the lengths return from Python, and each distinct piece between
    safe boundaries is encoded once per worker.
    """
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), definition), pa.int64())

    return lengths(text)
