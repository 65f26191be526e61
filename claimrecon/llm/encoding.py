"""Tokenizer access for Arrow functions: every distinct piece of text is encoded once.

A tokenizer file is read where the job is planned and its definition travels
with the function, so executors need no copy of the file.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa

BATCH_BYTES = 1 << 20
ENTRY_BYTES = 170  # of a remembered piece, besides its content


def release_memory() -> None:
    """Give back what Arrow has freed but keeps for later, which would count while a worker waits or does other work."""
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, one per Python worker, on the worker's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def batches_by_size(items: Iterable, limit: int = BATCH_BYTES, size: Callable = len) -> Iterator[list]:
    """Consecutive lists of items whose sizes add up to about ``limit`` each."""
    batch, held = [], 0
    for item in items:
        batch.append(item)
        held += size(item) + 1
        if held >= limit:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PieceEncoder:
    """Remembers what each distinct piece encodes to.

    ``value`` turns the tokenizer's encoding of a piece into what is kept.
    Once what is remembered takes about ``max_bytes``, the memory starts afresh,
    which bounds a worker's size and changes no result.
    """

    def __init__(self, definition: str, value: Callable, max_bytes: int = 160 << 20):
        self._tokenizer = load_tokenizer(definition)
        self._value = value
        self._max_bytes = max_bytes
        self._held = 0
        self._known: dict = {}

    def lookup(self, pieces: Iterable) -> Callable:
        """A function from each of ``pieces`` (str, or bytes in UTF-8) to its value."""
        wanted = set(pieces)
        if self._held > self._max_bytes:
            self._known, self._held = {}, 0
        missing = sorted(wanted.difference(self._known), key=len)
        self._held += sum(ENTRY_BYTES + 5 * len(piece) for piece in missing)  # a piece, and up to 4 bytes of ids for each of its own
        for batch in batches_by_size(missing):
            texts = [x.decode() if isinstance(x, bytes) else x for x in batch]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self._known.update(zip(batch, map(self._value, encoded), strict=True))
        return self._known.__getitem__
