"""Encoding texts with the ``tokenizers`` library, one call per distinct word.

The library encodes about a million characters a second, and most words of a corpus come back again and
again. A text is cut before each space or newline that follows a visible character, and such a piece once more
before the punctuation that ends it. The vocabularies' splitting rules never join what stands on the two sides of
such a cut, so encoding the parts one by one gives the ids of the whole text. Each Python worker remembers parts
that it has encoded.
"""

from __future__ import annotations

import os
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dichot.llm.memory import remembered

#: Unicode white space, as the splitting rules see it.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts with a separator after white space, or with the mark used for cutting, are cut by PIECE.
UNEVEN = rf"[{SPACE}][ \n]|\x{{0}}"
_SPACE = re.sub(r"\\x\{(\w+)\}", lambda m: f"\\u{int(m[1], 16):04x}", SPACE)
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Punctuation that is cut off behind a letter or digit of LETTERS. An apostrophe may belong to the letters behind it.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() or c in "0123456789")

#: Parts that a worker remembers, about 200 bytes each, besides those new in its last column.
REMEMBERED = 500_000


class WordEncoder:
    """Encodes columns of texts to token ids, without special tokens."""

    def __init__(self, definition: str, most: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.most = most
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint16), 0
        self.starts, self.lengths, self.met = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int32), np.zeros(1 << 14, np.int32)

    def forget_rare(self) -> None:
        """Keep the half of ``most`` that was met most often; what was met long ago counts less each time."""
        n = len(self.known)
        kept = np.sort(np.argsort(-self.met[:n], kind="stable")[: self.most // 2])
        chosen = np.zeros(n, bool)
        chosen[kept] = True
        self.known = {part: i for i, part in enumerate(compress(self.known, chosen.tolist()))}
        self.lengths, self.met = self.lengths[kept], self.met[kept] // 2
        self.ids = runs(self.ids, self.starts[kept], self.lengths)
        self.used = len(self.ids)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def learn(self, parts: list[str]) -> None:
        """Encode new parts and remember their ids."""
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        first, n = len(self.known), len(parts)
        lengths = np.fromiter(map(len, encoded), np.int32, n)
        total = int(lengths.sum())
        flat = np.fromiter(chain.from_iterable(encoded), np.uint16, total)
        self.ids = _room(self.ids, self.used + total)
        self.starts, self.lengths, self.met = (_room(x, first + n) for x in (self.starts, self.lengths, self.met))
        self.ids[self.used : self.used + total] = flat
        self.lengths[first : first + n], self.met[first : first + n] = lengths, 0
        self.starts[first : first + n] = self.used + np.cumsum(lengths) - lengths
        self.used += total
        self.known.update(zip(parts, range(first, first + n), strict=True))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the offsets of each text's; null reads as empty."""
        if len(self.known) > self.most:
            self.forget_rare()
        pieces, bounds = cut(pc.fill_null(column, ""))
        coded = pieces.dictionary_encode()
        parts = halves(strings(coded.dictionary))
        new = list(set(parts).difference(self.known))
        for k in range(0, len(new), 10_000):  # the library's results take much more room than the ids
            self.learn(new[k : k + 10_000])
        number = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        self.met[: len(self.known)] += np.bincount(number, minlength=len(self.known)) > 0
        # The ids of each distinct piece, then those of all pieces.
        lengths = self.lengths[number]
        own, sizes = runs(self.ids, self.starts[number], lengths), lengths[::2] + lengths[1::2]
        at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at], dtype=np.int64)])
        return runs(own, (np.cumsum(sizes, dtype=np.int64) - sizes)[at], sizes[at]), ends[bounds]


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` from ``starts`` on, one behind the other."""
    before = np.cumsum(lengths, dtype=np.int64) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def halves(pieces: list[str]) -> list[str]:
    """Each piece without the punctuation that ends it, followed by that punctuation, or whole and followed by nothing."""
    out = []
    for piece in pieces:
        stem = piece.rstrip(MARKS)
        out += (stem, piece[len(stem) :]) if stem[-1:] in LETTERS else (piece, "")
    return out


def strings(column: pa.Array) -> list[str]:
    """The values of a column without nulls; one split of a joined string is faster than ``to_pylist``."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), "\0")[0].as_py().split("\0")
    return joined if len(joined) == len(column) else column.to_pylist()


def cut(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, and where each text's begin."""
    uneven = pc.match_substring_regex(column, UNEVEN).to_numpy(zero_copy_only=False)
    marked = pc.replace_substring(pc.replace_substring(column, " ", "\0 "), "\n", "\0\n")
    lists = pc.split_pattern(marked, "\0")
    if uneven.any():
        texts = column.to_pylist()
        own = pa.array([PIECE.findall(t) if u else None for t, u in zip(texts, uneven, strict=True)], lists.type)
        lists = pc.if_else(pa.array(uneven), own, lists)
    return lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread keeps memory of its own
    return remembered(("words", hash(definition)), lambda: WordEncoder(definition))
