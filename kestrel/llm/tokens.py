"""Token ids of whole texts, encoding every distinct chunk of text once per worker.

A text is cut where the tokenizer's own splitting always cuts, so joining the ids of the
chunks gives the ids of the text. Natural text repeats its words, so most chunks come from
memory, which is several times faster than encoding texts as they are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# Stands for the end of a word in merge ranks; no UTF-8 text holds this byte.
_WORD_END = b"\xff"


# Latin letters up to U+024F, with the space that byte-level tokens may start with.
_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,]?)")


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merge_ranks(definition: bytes) -> dict[bytes, int]:
    """A byte-pair vocabulary as bytes and ids, which rise in the order of the merges."""
    model = json.loads(definition)["model"]
    alphabet, suffix, ranks = _byte_alphabet(), model.get("end_of_word_suffix") or "", {}
    for token, rank in model["vocab"].items():
        ended = bool(suffix) and token.endswith(suffix)
        letters = token.removesuffix(suffix) if ended else token
        if all(c in alphabet for c in letters):
            ranks[bytes(alphabet[c] for c in letters) + _WORD_END * ended] = rank
    return ranks


class TokenCache:
    """Ids of texts under one tokenizer, as little-endian unsigned 32-bit bytes.

    ``spaced=False`` suits tokenizers that drop white space: chunks are words. ``spaced=True``
    suits byte-level tokenizers that attach a single space to the word after it: chunks are
    words with that space, and texts with longer runs of spaces are encoded as one chunk.
    """

    def __init__(self, definition: bytes, spaced: bool, limit: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        ranks = merge_ranks(definition)
        self._merge = Encoding("words", pat_str="", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self._word_end = _WORD_END if not spaced else b""
        self._spaced = spaced
        self._limit = limit
        self._ids: dict[bytes, bytes] = {}
        self._encode([b".", b","])
        self._stops = {stop.decode(): ids for stop, ids in self._ids.items()}

    def _learn(self, missing: list[bytes]) -> None:
        """Remember the ids of new chunks. A Latin word goes straight to the merges, and a stop or
        comma after it is a token of its own; anything else takes the tokenizer's full course of
        normalising and splitting."""
        ids, merge, end, others = self._ids, self._merge, self._word_end, []
        text = b"\0".join(missing).decode("utf-8", "replace")
        for chunk, match in zip(missing, map(_WORD.fullmatch, (text if self._spaced else text.lower()).split("\0"))):
            if match:
                word, stop = match.groups()
                found = array("I", merge(word.encode() + end)).tobytes()
                ids[chunk] = found + self._stops[stop] if stop else found
            else:
                others.append(chunk)
        self._encode(others)

    def _encode(self, chunks: list[bytes]) -> None:
        found = self._tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in chunks], add_special_tokens=False)
        self._ids.update((c, np.array(x.ids, "<u4").tobytes()) for c, x in zip(chunks, found))

    def _chunks(self, text: bytes) -> list[bytes]:
        if not self._spaced:
            # Special tokens are the one thing that is told apart by case.
            return (text if b"<|" in text else text.lower()).split()
        if b"  " in text:
            return [text]
        first, *rest = text.split(b" ")
        return [*([first] if first else []), *[b" " + w for w in rest]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self._ids) > self._limit:
            self._ids.clear()
        chunks = [self._chunks(t) for t in texts]
        missing = set(chain.from_iterable(chunks)).difference(self._ids)
        odd = {c for c in missing if b"\0" in c}
        self._encode(list(odd))
        self._learn(list(missing - odd))
        get = self._ids.__getitem__
        return [b"".join(map(get, c)) for c in chunks]


@lru_cache(maxsize=2)
def token_cache(definition: bytes, spaced: bool) -> TokenCache:
    """The worker's cache for a tokenizer definition (the bytes of its JSON file)."""
    return TokenCache(definition, spaced)


def read_definition(name: str, folder: str | None = None) -> bytes:
    """Bytes of a tokenizer's JSON file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
