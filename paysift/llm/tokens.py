"""Token ids of whole texts under a public word-level BPE vocabulary, fast enough for a corpus.

The vocabulary never joins characters across white space, so the ids of a text are those of its space-separated
chunks in a row. Each worker remembers the ids of chunks that it has met. Plain words of Latin letters, which make
up nearly all new chunks, skip the vocabulary's normaliser: they are lower-cased and merged directly.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

#: Vocabulary file in the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"
#: Chunks that a worker remembers before it starts afresh (about 60 MB), and the longest that it remembers.
REMEMBERED, LONGEST = 300_000, 64
#: Letters below this code point have no form that normalisation would change.
BEYOND_LATIN = "ɐ"
#: How the vocabulary marks the end of a word, and the byte, absent from UTF-8, that stands for it in merges.
WORD_END, END_BYTE = "</w>", b"\xff"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write byte b as character b if that is printable, else as the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(vocabulary: str):
    """Splits the bytes of one lower-case word, END_BYTE included, into ids."""
    import tiktoken

    byte_of = _byte_of_letter()
    ranks = {}
    for token, i in json.loads(vocabulary)["model"]["vocab"].items():
        ends = token.endswith(WORD_END)
        if all(c in byte_of for c in token.removesuffix(WORD_END)):
            ranks[bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + END_BYTE * ends] = i
    special = {t: ranks.pop(t.encode()) for t in ("<|startoftext|>", "<|endoftext|>") if t.encode() in ranks}
    encoding = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens=special)
    return encoding._core_bpe.encode_single_piece


class ChunkEncoder(dict):
    """Maps a chunk of text without spaces to its ids, as unsigned little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer, self._merge = Tokenizer.from_str(vocabulary), _merger(vocabulary)

    def __missing__(self, chunk: str) -> bytes:
        word, mark = (chunk[:-1], chunk[-1]) if chunk[-1:] in {".", ",", "!", "?"} else (chunk, "")
        lower = word.lower()
        if lower.isalpha() and max(lower) < BEYOND_LATIN:
            ids = self._merge(lower.encode() + END_BYTE)
            packed = struct.pack(f"<{len(ids)}I", *ids) + (self[mark] if mark else b"")
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONGEST:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary, given as the text of its file."""
    return ChunkEncoder(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """Text of the vocabulary file (below 2 MB) in ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads it and sends it along with the tasks, so that executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()
