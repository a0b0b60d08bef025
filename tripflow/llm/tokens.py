"""Token ids of whole texts, with the ids of words already met kept in memory.

The byte-level tokenizers read here never join text across white space, except for one space
before a word, nor a word with the punctuation after it. So a text is cut there, and each distinct
piece is encoded once per task. Apostrophes stay with their words, as in "it's".
"""

from __future__ import annotations

import os
import re
import struct
from itertools import islice

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
MARKS = r"!-&(-/:-@\[-`{-~"
PIECES = re.compile(f" ?[{LETTERS}]+(?=[{MARKS}{WHITE}]|\\Z)| ?[{MARKS}]+(?=[{LETTERS}0-9{WHITE}]|\\Z)"
                    f"| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
MOST_PIECES = 400_000
LONGEST_KEPT = 64

_loaded: dict[str, TokenEncoder] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Encodes texts as little-endian 32-bit ids with a byte-level tokenizer given as JSON."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    @classmethod
    def load(cls, definition: str) -> TokenEncoder:
        """The encoder of this worker process, so that tasks share its tables."""
        if definition not in _loaded:
            _loaded[definition] = cls(definition)
        return _loaded[definition]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. All pieces that were not met before are encoded in one call."""
        cut = [None if any(x in text for x in self._special) else PIECES.findall(text) for text in (x or "" for x in texts)]
        known = self._known
        new = list(set().union(*filter(None, cut)).difference(known))
        for piece, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[piece] = _packed(found.ids)
        out = [self._whole(text) if pieces is None else b"".join(map(known.__getitem__, pieces)) for text, pieces in zip(texts, cut)]
        for x in new:
            if len(x) > LONGEST_KEPT:
                del known[x]
        if len(known) > MOST_PIECES:
            # The oldest half goes; frequent pieces are soon met again.
            self._known = dict(islice(known.items(), len(known) // 2, None))
        return out

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def forget(self) -> None:
        """Free the pieces met so far."""
        self._known = {}
