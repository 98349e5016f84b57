"""Token ids of many texts, with each distinct word encoded once."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# A single space before a word always starts a token, and a single newline
# between words is one.  Runs of white space are split by rules that look
# further, so texts with runs are cut only at the spaces before words.
_RUN_OF_SPACE = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r" (?=\S)")
_ENDS = (".", ",")
_MAX_WORDS = 400_000


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    Such a tokenizer never merges across a single space, so the ids of a text
    are the ids of its words in turn, each with its leading space.  Words
    repeat far more often than not, which makes this many times faster than
    encoding whole texts.  A special token written out in a text becomes its id,
    as it does in a plain call of the tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.numbers) > _MAX_WORDS:
            self._forget()
        pieces = [self._pieces(text or "") for text in texts]
        flat = list(chain.from_iterable(pieces))
        new = list(set(flat).difference(self.numbers))
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])]
        return ids, np.diff(bounds)

    def _pieces(self, text: str) -> list[str]:
        """Words without the space before them; one that starts a text or a
        line has a newline before it, and so has every line's end."""
        if _RUN_OF_SPACE.search(text):
            first, *rest = _BEFORE_WORD.split(text)
            return ["\n" + first, *rest]
        return ("\n" + text.replace("\n", " \n\n \n")).split(" ")

    def _learn(self, words: list[str]) -> None:
        """Number new words and keep their ids.  A stop or comma after a
        letter is a token of its own, so such words take their stem's ids."""
        stems = {w: w[:-1] for w in words if w[-1:] in _ENDS and w[-2:-1].isalpha()}
        plain = list({w for w in words if w not in stems}.union(stems.values()).difference(self.numbers))
        if plain:
            found = self.tokenizer.encode_batch_fast(
                [w[1:] if w[:1] == "\n" else " " + w for w in plain], add_special_tokens=False)
            self._store(plain, [f.ids for f in found])
        ends = {end: self.tokenizer.encode(end, add_special_tokens=False).ids for end in _ENDS}
        known, ids = self.numbers, self.ids
        spans = [(self.starts[known[s]], self.lengths[known[s]]) for s in stems.values()]
        self._store(list(stems), [
            [*ids[a:a + n].tolist(), *ends[w[-1]]] for w, (a, n) in zip(stems, spans, strict=True)])

    def _store(self, words: list[str], lists: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)),
                                strict=True))
        fresh = np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum()))
        self.ids = np.concatenate([self.ids, fresh])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
