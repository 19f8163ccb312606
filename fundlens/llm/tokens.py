"""Token ids of many texts, encoded word by word and remembered."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: ASCII marks that a tokenizer keeps apart from a letter or digit before them, whatever follows.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


class WordEncoder(dict):
    """Word (bytes without white space) to its token ids, as bytes of ``kind``.

    For tokenizers that lower-case, drop white space and never join text across it: a
    text's ids are then those of its words in order, and most words recur. A word is
    looked up in lower case and without the marks at its end before the
    tokenizer sees it. :attr:`by_word` tells whether a tokenizer is of this kind.
    """

    LIMIT = 1_000_000

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 65_536 else np.uint32
        special = [re.escape(t.content.lower().encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)", re.IGNORECASE)
        self.by_word = self._ids("\tSome words,\n(and) B's.  ") == [i for w in ("some", "words", ",", "(", "and", ")", "b", "'s", ".") for i in self._ids(w)]
        self.letters = self._letters() if self.by_word else {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model sees of ``text``."""
        t = self.tokenizer
        return [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text))]

    def _letters(self) -> dict[str, str]:
        """How the model sees each Latin letter, if that does not depend on the letters beside it."""
        found = {c: self._pieces(f"a{c}a") for c in map(chr, range(0x250)) if c.isalpha()}
        return {c: pieces[0][1:-1] for c, pieces in found.items() if len(pieces) == 1}

    def __missing__(self, word: bytes) -> bytes:
        low = word.lower()
        core = low.rstrip(_MARKS)
        if self.special.search(word):
            value = self._packed(self._ids(word.decode()))
        elif core != word and (core[-1:].isalnum() or core.decode()[-1:] in self.letters):
            value = self[core] + self[low[len(core) :]] if len(core) < len(low) else self[core]
        elif low != word:
            value = self[low]
        else:
            text, tokenize = word.decode(), self.tokenizer.model.tokenize
            try:
                pieces = ["".join([self.letters[c] for c in text])]
            except KeyError:
                pieces = self._pieces(text)
            value = self._packed([x.id for piece in pieces for x in tokenize(piece)])
        if len(self) >= self.LIMIT:
            for old in list(islice(self, self.LIMIT // 2)):
                del self[old]
        self[word] = value
        return value

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.kind is np.uint16 else "I", ids).tobytes()

    def encode(self, text: str | None, end: int) -> bytes:
        """All ids of ``text`` and then ``end``."""
        if not self.by_word:
            return self._packed([*self._ids(text or ""), end])
        return b"".join(map(self.__getitem__, (text or "").encode().split())) + self._packed([end])


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text, kept for the tasks of one Python worker."""
    return WordEncoder(spec)
