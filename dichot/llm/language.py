"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability is the sum
over all ways to cut it into pieces, which the forward algorithm takes in one pass over its letters. The
probabilities are learned by expectation maximisation: forward and backward sums say how often each piece is
expected in the words of each language. A text's language is the one that makes its words likeliest.

Words are runs of letters in lower case. Each Python worker remembers the scores of the words it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.llm.memory import forget, remembered
from dichot.llm.storage import stored
from dichot.llm.text import mix, run_hashes, slices
from dichot.llm.word_tokens import strings

#: Letters of a word that are read together; longer runs are cut into such parts.
WORD = 24
#: Probability of a letter that is no piece, and what is added to each piece's expected count.
UNKNOWN, SMOOTHING = 1e-7, 0.05
#: Words and scores, one for each language, that a worker remembers; beyond either the memory starts afresh.
REMEMBERED, REMEMBERED_SCORES = 400_000, 4_000_000
#: Scores worked out at once.
SCORES = 80_000
SLICE_BYTES = 4 << 20
#: How much less likely than usual, by its logarithm, a text's letters may be on average, and what any text may have on top.
MARGIN, SLACK = 2.5, 20.0


def vocabulary(model: bytes) -> dict[str, int]:
    """The pieces of a SentencePiece model in lower case, numbered from 1; 0 is any unknown letter."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i).lower() for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i)))
    return {piece: i for i, piece in enumerate(sorted({p for p in pieces if len(p) <= WORD and p.strip("▁").isalpha()}), 1)}


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a column of texts in a row, and the offsets of each text's; null reads as empty."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(letters, " "), " ")
    return lists.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])


class Pieces:
    """The vocabulary as hashes of its pieces' letters, to find many strings at once."""

    def __init__(self, numbers: dict[str, int]):
        self.count, self.longest = len(numbers), max(map(len, numbers))
        letters, bounds = letters_of(list(numbers))
        hashes = run_hashes(letters, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.fromiter(numbers.values(), np.int64, len(numbers))[order]
        self.filled = np.zeros(1 << 22, bool)
        self.filled[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and their numbers."""
        at = np.flatnonzero(self.filled[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), self.count - 1)
        same = self.hashes[place] == hashes[at]
        return at[same], self.numbers[place[same]]


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A random-looking value for each letter of all words in a row, and the words' offsets."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    return mix(points + np.uint64(1)), np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])


class Lattice:
    """Every place of every vocabulary piece in a list of words, ordered by where it ends."""

    def __init__(self, words: list[str], pieces: Pieces):
        marked = ["▁" + word for word in words]
        parts = [word[k : k + WORD] for word in marked for k in range(0, len(word), WORD)]
        self.owner = np.repeat(np.arange(len(words)), [-(-len(word) // WORD) for word in marked])
        letters, bounds = letters_of(parts)
        self.sizes = np.diff(bounds)
        word, begin = np.repeat(np.arange(len(parts)), self.sizes), np.arange(len(letters))
        left = np.repeat(bounds[1:], self.sizes) - begin
        found = []
        for size in range(1, min(pieces.longest, WORD) + 1):
            begin = begin[left[begin] >= size]
            at, piece = pieces.find(run_hashes(letters, begin, begin + size))
            if size == 1:  # a letter that is no piece is an unknown one
                every = np.zeros(len(begin), np.int64)
                every[at] = piece
                at, piece = np.arange(len(begin)), every
            found.append((begin[at], np.full(len(at), size), piece))
        begin, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        own = word[begin]
        start = begin - bounds[own]
        order = np.argsort((start + size) * (len(parts) + 1) + own, kind="stable")
        self.end, self.word, self.start, self.piece = (start + size)[order], own[order], start[order], piece[order]

    def sums(self, chances: np.ndarray, forward: bool = True) -> np.ndarray:
        """Summed probability of all ways to reach each letter of each part from its beginning, or its end."""
        at, source = (self.end, self.start) if forward else (self.start, self.end)
        total = np.zeros((len(self.sizes), WORD + 1, chances.shape[1]))
        total[np.arange(len(self.sizes)), 0 if forward else self.sizes] = 1
        order = np.arange(len(at)) if forward else np.lexsort((self.word, at))
        bounds = np.searchsorted(at[order], np.arange(WORD + 2))
        for step in range(1, WORD + 1) if forward else range(WORD - 1, -1, -1):
            own = order[bounds[step] : bounds[step + 1]]
            if len(own):
                word = self.word[own]
                begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                total[word[begins], step] = np.add.reduceat(total[word, source[own]] * chances[self.piece[own]], begins)
        return total

    def scores(self, chances: np.ndarray, n: int) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        ends = self.sums(chances)[np.arange(len(self.sizes)), self.sizes]
        out = np.zeros((n, chances.shape[1]))
        np.add.at(out, self.owner, np.log(ends))
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language, for words found ``counts`` times.

        Two more rows have the logarithm of all these words' probability and the number of their letters."""
        before, behind = self.sums(chances), self.sums(chances, forward=False)
        weight = counts[self.owner] / behind[:, 0]
        share = before[self.word, self.start] * chances[self.piece] * behind[self.word, self.end] * weight[self.word]
        pieces = np.stack([np.bincount(self.piece, share[:, k], len(chances)) for k in range(chances.shape[1])], 1)
        times = counts[self.owner]
        return np.vstack([pieces, (np.log(behind[:, 0]) * times).sum(axis=0), self.sizes @ times])


@dataclass
class LanguageModel:
    """``chances[piece, language]``; the first row is that of unknown letters. ``usual`` is the logarithm of a letter's
    probability in each language, on average over the texts it was learned from."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    usual: np.ndarray


class WordScores:
    """A worker's memory of word scores."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.scores = np.zeros((1, len(self.model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED or self.scores.size > REMEMBERED_SCORES:
            self.forget()
        new = [w for w in words if w not in self.known]
        made = [self.scores]
        size = max(1, SCORES // len(self.model.languages))
        for k in range(0, len(new), size):
            part = new[k : k + size]
            made.append(Lattice(part, self.model.pieces).scores(self.model.chances, len(part)))
        self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
        self.scores = np.concatenate(made)
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def lowest_of_each(keys: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of ``keys`` (doc_id, lang) with the lowest hashes in each language, without repeats.

    A language's number of documents says below which hash about twice as many lie, so only these are ranked.
    """
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    share = keys.groupBy("lang").agg((F.lit(2.0 * most + 20) / F.approx_count_distinct("doc_id")).alias("share"))
    # One row for each language, so they can be broadcast.
    low = keys.join(F.broadcast(share), "lang").where(place <= F.col("share")).select("doc_id", "lang").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return low.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def learn_languages(docs: DataFrame, model: bytes, max_documents: int = 2_000, turns: int = 3) -> LanguageModel:
    """Learn every language of ``docs`` (doc_id, text, lang), each from at most ``max_documents`` documents: its
    lowest by a hash of doc_id. ``model`` is the content of a SentencePiece model, whose pieces alone are used.
    Rows without doc_id, text or language are passed over. If none remains, the model knows no language."""
    pieces = Pieces(vocabulary(model))
    sample = lowest_of_each(docs.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "lang"), max_documents)
    # A bounded number of keys for each language, so they can be broadcast. Written once, as each turn reads the texts.
    chosen = stored(docs.select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"]))
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    chances = np.full((pieces.count + 1, len(languages)), 1 / pieces.count)
    chances[0] = UNKNOWN
    usual = np.zeros(len(languages))
    for _ in range(turns if languages else 0):

        def expect(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            forget()
            total, size = np.zeros((len(chances) + 2, len(languages))), max(1, SCORES // len(languages))
            for batch in batches:
                own = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
                for a, z in slices(batch.column(1), 1 << 20):
                    coded, bounds = words_of(batch.column(1)[a:z])
                    words = strings(coded.dictionary)
                    cell = coded.indices.to_numpy() * len(languages) + np.repeat(own[a:z], np.diff(bounds))
                    counts = np.bincount(cell, minlength=len(words) * len(languages)).reshape(-1, len(languages))
                    for k in range(0, len(words), size):
                        total += Lattice(words[k : k + size], pieces).expected(chances, counts[k : k + size])
            piece, language = np.nonzero(total)
            yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "n"])

        # As many rows as the vocabulary has pieces, for each language.
        counts = chosen.select("lang", "text").mapInArrow(expect, "piece bigint, language bigint, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).collect()
        total = np.zeros((len(chances) + 2, len(languages)))
        for piece, language, n in counts:
            total[piece, language] = n
        new, usual = total[:-2] + SMOOTHING, total[-2] / np.maximum(total[-1], 1)
        chances = new / new[1:].sum(axis=0)
        chances[0] = UNKNOWN
    return LanguageModel(languages, pieces, chances, usual)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text and any others) with ``lang_pred``, ``score``, the language's probability among those learned, and
    ``fits``, whether the text reads like that language at all.

    These are replaced where ``docs`` has them. A text that is null or has no letter gets ``und`` and the score 0,
    and so does every text if the model knows no language.
    Ties go to the language that comes first in the alphabet.
    """
    docs = docs.drop("lang_pred", "score", "fits")
    if not model.languages:
        return docs.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("fits"))
    at = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    key = hash(model.chances.tobytes())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(("languages", key), lambda: WordScores(sent.value))
        languages = np.array([*sent.value.languages, "und"], object)
        for batch in batches:
            for a, z in slices(batch.column(at), SLICE_BYTES):
                part = batch.slice(a, z - a)
                coded, bounds = words_of(part.column(at))
                words = strings(coded.dictionary)
                scores = np.zeros((bounds[-1] + 1, len(languages) - 1))
                np.cumsum(known.of(words)[coded.indices.to_numpy()], axis=0, out=scores[1:])
                total = scores[bounds[1:]] - scores[bounds[:-1]]
                best = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                letters = pc.fill_null(pc.match_substring_regex(part.column(at), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[coded.indices.to_numpy()])])
                size = sizes[bounds[1:]] - sizes[bounds[:-1]]
                fits = letters & (total.max(axis=1) >= (sent.value.usual[best] - MARGIN) * size - SLACK)
                best = np.where(letters, best, len(languages) - 1)
                found = [pa.array(languages[best], pa.string()), pa.array(np.where(letters, chance, 0.0)), pa.array(fits)]
                yield pa.record_batch([*part.columns, *found], [*part.schema.names, "lang_pred", "score", "fits"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double, fits boolean")
