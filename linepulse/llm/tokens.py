"""Token ids of whole texts, remembering the ids of chunks already seen in this process."""

from __future__ import annotations

import numpy as np

# a run of these after an ASCII letter is always a token of its own in the word-wise vocabularies used here; other
# letters can become a letter and a mark first, and the mark then joins what follows
TAIL = ".,;:!?*$%&#|"


class ChunkIds(dict):
    """Maps a chunk of text without spaces to the bytes of its ids (little-endian unsigned 32-bit).

    For tokenizers that drop white space and never join letters with the punctuation after them,
    the ids of a text are those of its chunks in order. Most chunks repeat, so few reach the
    tokenizer. The store starts anew once it holds ``limit`` chunks, which bounds its memory.
    """

    def __init__(self, tokenizer_file: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(TAIL)
        if stem != chunk and stem[-1:].isascii() and stem[-1:].isalpha():
            ids = self[stem] + self[chunk[len(stem):]]
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.limit:
            self.clear()
            self[""] = b""
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, ChunkIds] = {}


def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """The store of this process for one tokenizer file."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = ChunkIds(tokenizer_file)
    return _loaded[tokenizer_file]
