"""Language identification by unigrams, marginalised over segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary.  A word can be cut into pieces in many ways; a forward pass sums
the probability of all of them, so no single segmentation has to be right.
A text's score in a language is the product over its words.  The
probabilities are learned by expectation maximisation over the words of a
bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.workspace import shared_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Labelled documents that the fit takes of each language, about.
FIT_DOCUMENTS = 600
ROUNDS = 5
#: Counts added to every piece, so that none is impossible in any language.
SMOOTHING = 0.05
#: Probability of a character that no piece covers, the same in all languages.
UNKNOWN = 1e-7
#: Runs of letters are scored in parts of this length.  This bounds the work on scripts without spaces, and
#: keeps the probability of letters that no piece covers far above the smallest number a double holds.
LONGEST_WORD = 40
#: Factor per character that keeps the products within floating-point range.
SCALE = 16.0
#: Words whose scores a task keeps before it starts afresh; bounds its memory.
MOST_WORDS = 500_000
UNDETERMINED = "und"
#: Marks the start of a word in the vocabulary.
START = "▁"
WORD = re.compile(r"[^\W\d_]+")


def vocabulary(path: str | None = None) -> list[str]:
    """The vocabulary's lower-case letter pieces; those for the start of a word begin with a mark."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(k) for k in range(model.get_piece_size())}
    letters = lambda p: p.removeprefix(START)
    return sorted(p for p in pieces if letters(p).isalpha() and p == p.lower())


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, long ones in parts."""
    found = WORD.findall((text or "").lower())
    if "".join(found).isalpha() and max(map(len, found)) <= LONGEST_WORD:
        return found
    out = []
    for word in found:
        if not word.isalpha():  # superscripts and the like
            word = "".join(filter(str.isalpha, word))
        if len(word) > LONGEST_WORD:
            out += [word[k : k + LONGEST_WORD] for k in range(0, len(word), LONGEST_WORD)]
        elif word:
            out.append(word)
    return out


class Lattice:
    """All ways to cut words into pieces, for many words at once."""

    def __init__(self, pieces: Sequence[str]):
        self.base = np.uint64(0x9E3779B97F4A7C15)
        self.size = len(pieces)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for number, piece in enumerate(pieces):
            by_length.setdefault(len(piece), []).append((self._hash(piece), number))
        self.tables = {}
        for length, entries in sorted(by_length.items()):
            keys, numbers = zip(*sorted(entries), strict=True)
            self.tables[length] = (np.array(keys, np.uint64), np.array(numbers))

    def _hash(self, piece: str) -> int:
        key = 0
        for char in piece:
            key = (key * int(self.base) + ord(char)) % 2**64
        return key

    def edges(self, words: Sequence[str]) -> tuple[np.ndarray, list[list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Lengths with the start mark, and per end position the pieces that end there.

        ``words`` must fall in length, so that those reaching a position come
        first.  A piece is given as its length, the rows it fits and its number.
        """
        sizes = np.array([len(w) + 1 for w in words])
        codes = np.zeros((int(sizes[0]), len(words)), np.uint64)
        flat = np.frombuffer("".join(START + w for w in words).encode("utf-32-le"), np.uint32)
        codes[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(np.arange(len(words)), sizes)] = flat
        steps: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[]]
        for end in range(1, len(codes) + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))
            key, power, found = np.zeros(n, np.uint64), np.uint64(1), []
            for length in range(1, min(end, max(self.tables)) + 1):
                key = key + codes[end - length, :n] * power
                power = np.uint64(int(power) * int(self.base) % 2**64)
                if length in self.tables:
                    keys, numbers = self.tables[length]
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    rows = np.flatnonzero(keys[at] == key)
                    if len(rows):
                        found.append((length, rows, numbers[at[rows]]))
            steps.append(found)
        return sizes, steps

    def forward(self, sizes: np.ndarray, steps: list, chances: np.ndarray) -> np.ndarray:
        """Scaled probability of every beginning of every word: position, word, language."""
        alpha = np.zeros((len(steps), len(sizes), chances.shape[1]))
        alpha[0] = 1
        for end in range(1, len(steps)):
            alpha[end] = alpha[end - 1] * (UNKNOWN * SCALE)
            for length, rows, numbers in steps[end]:
                alpha[end, rows] += alpha[end - length, rows] * chances[numbers] * SCALE**length
        return alpha

    def log_chances(self, words: Sequence[str], chances: np.ndarray, most: int = 20_000) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        out = np.empty((len(words), chances.shape[1]))
        order = np.argsort([-len(w) for w in words], kind="stable")
        for k in range(0, len(order), most):
            part = order[k : k + most]
            sizes, steps = self.edges([words[i] for i in part])
            alpha = self.forward(sizes, steps, chances)
            ends = alpha[sizes, np.arange(len(part))]
            out[part] = np.log(ends) - np.log(SCALE) * sizes[:, None]
        return out

    def expected(self, words: Sequence[str], counts: np.ndarray, chances: np.ndarray, most: int = 5_000) -> np.ndarray:
        """How often each piece is used in each language, on average over segmentations."""
        out = np.zeros(chances.shape)
        order = np.argsort([-len(w) for w in words], kind="stable")
        for k in range(0, len(order), most):
            part = order[k : k + most]
            sizes, steps = self.edges([words[i] for i in part])
            alpha = self.forward(sizes, steps, chances)
            here = np.arange(len(part))
            beta = np.zeros(alpha.shape)
            beta[sizes, here] = counts[part] / alpha[sizes, here]
            for end in range(len(steps) - 1, 0, -1):
                beta[end - 1] += beta[end] * (UNKNOWN * SCALE)
                for length, rows, numbers in steps[end]:
                    back = beta[end, rows] * chances[numbers] * SCALE**length
                    used = alpha[end - length, rows] * back
                    beta[end - length, rows] += back
                    for lang in range(out.shape[1]):
                        out[:, lang] += np.bincount(numbers, used[:, lang], len(out))
        return out


class WordScores:
    """Log probabilities of words, kept for the words to come."""

    def __init__(self, lattice: Lattice, chances: np.ndarray):
        self.lattice, self.chances = lattice, chances
        self.reset()

    def reset(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.empty((0, self.chances.shape[1]))

    def totals(self, texts: list[list[str]]) -> list[np.ndarray | None]:
        """Log probability of each text in each language; None for a text without words."""
        if len(self.number) > MOST_WORDS:
            self.reset()
        flat = [w for words in texts for w in words]
        if fresh := list(set(flat).difference(self.number)):
            self.number.update(zip(fresh, range(len(self.number), len(self.number) + len(fresh)), strict=True))
            self.scores = np.concatenate([self.scores, self.lattice.log_chances(fresh, self.chances)])
        rows = self.scores[np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))]
        ends = np.cumsum([len(words) for words in texts])
        return [rows[e - len(w) : e].sum(0) if w else None for e, w in zip(ends.tolist(), texts, strict=True)]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct ``lang, score``: the likeliest language and its share of the probability.

        All languages are equally likely beforehand.  A text without letters,
        or null, is ``und`` with score 0; so is every text if nothing was learned.
        """
        languages, pieces, chances = self.languages, self.pieces, self.chances
        kind = pa.struct({"lang": pa.string(), "score": pa.float64()})

        @F.arrow_udf("lang string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scores = WordScores(Lattice(pieces), chances)
            for texts in batches:
                rows, step = [], 2000
                for k in range(0, len(texts), step):
                    rows += map(guess, scores.totals([words_of(t) for t in texts.slice(k, step).to_pylist()]))
                yield pa.array(rows, kind)

        def guess(total: np.ndarray | None) -> dict:
            if total is None or not languages:
                return {"lang": UNDETERMINED, "score": 0.0}
            best = int(total.argmax())
            return {"lang": languages[best], "score": float(1 / np.exp(total - total[best]).sum())}

        return predict(text)


def word_counts(docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``word, counts``: how often each word stands in each language's texts."""

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    counted = docs.select("lang", F.explode(words("text")).alias("word")).groupBy("word")
    return counted.agg(F.array(*(F.count_if(F.col("lang") == x).cast("double") for x in languages)).alias("counts"))


def fit(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, vocabulary_path: str | None = None, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a language or text are left out.

    About ``fit_documents`` documents of each language are taken, whole, by a
    hash of their id.  Each round sums expected piece counts on Spark; the
    driver gets one number per piece and language.
    """
    shared_root(docs.sparkSession)
    labelled = docs.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), vocabulary(vocabulary_path)
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    if not languages:
        return LanguageModel(languages, pieces, chances)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, fit_documents / sizes[lang])))
    taken = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    words = word_counts(taken, languages).checkpoint()
    for _ in range(rounds):
        used = expected_counts(words, pieces, chances) + SMOOTHING
        chances = used / used.sum(0)
    return LanguageModel(languages, pieces, chances)


def expected_counts(words: DataFrame, pieces: list[str], chances: np.ndarray) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces), np.zeros(chances.shape)
        for batch in batches:
            if batch.num_rows:
                total += lattice.expected(batch.column("word").to_pylist(), np.array(batch.column("counts").to_pylist()), chances)
        at = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_pydict({"piece": pa.array(at, pa.int64()), "used": pa.array(list(total[at]), pa.list_(pa.float64()))})

    rows = words.mapInArrow(count, "piece bigint, used array<double>")
    sums = rows.groupBy("piece").agg(*(F.sum(F.col("used")[k]).alias(f"u{k}") for k in range(chances.shape[1])))
    out = np.zeros(chances.shape)
    for row in sums.collect():
        out[row[0]] = row[1:]
    return out
