"""Token ids of whole texts, by the ``tokenizers`` library, one word at a time.

The tokenizer used here drops white space and never joins characters across
it, so a text's ids are the ids of its words in a row.  Natural text repeats
its words, so Arrow numbers the words of a piece of text, a worker asks the
library once per distinct word, and the rest is looked up.  This is several
times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Sequence
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from spark_demand.llm.arrow_rows import in_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words a worker remembers before it starts afresh; bounds its memory.
MAX_WORDS = 400_000
#: Longer words are encoded each time and not remembered.
MAX_WORD_BYTES = 64
#: Words that one call of the library encodes.
CALL_WORDS = 1000
#: May open a special token, whose letters must keep their case.
_SPECIAL = b"<|"
#: Capitals that a combining mark may follow; these all lie from U+0300 on.
#: The tokenizer composes letters before it lower-cases them, and some marks
#: compose with one case only.
_MARKED = re.compile(rb"[A-Z](?=[\xcc-\xf4])")
#: A sign right after an ASCII letter or digit.  The tokenizer always cuts there.
_SIGN = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z0-9].)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job is planned and sent to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def take_runs(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``which`` of ``values`` in a row, and their lengths; run k is ``ends[k]:ends[k + 1]``."""
    starts = ends[which]
    lengths = ends[which + 1] - starts
    total = np.cumsum(lengths)
    size = int(total[-1]) if len(total) else 0
    return values[np.arange(size) + np.repeat(starts - total + lengths, lengths)], lengths


def worker_encoder(tokenizer: str) -> WordEncoder:
    """This Python worker's encoder.

    Spark gives a worker one task after another; words that one has looked up
    serve the next.  ``MAX_WORDS`` bounds the memory.
    """
    kept = sys.modules.setdefault("spark_demand_worker_state", ModuleType("spark_demand_worker_state"))
    if getattr(kept, "tokenizer", None) != tokenizer:
        kept.tokenizer, kept.encoder = tokenizer, WordEncoder(tokenizer)
    return kept.encoder


class WordEncoder:
    """Encodes texts through a word table that fills as words turn up."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(tokenizer)
        # Lower-case letters in composed form pass normalising and splitting
        # unchanged, so these words can skip both and share calls.  The words
        # of a call are distinct, so a cache would only cost time.
        model = json.loads(tokenizer)["model"]
        spaces = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = Tokenizer(
            models.BPE(
                vocab=model["vocab"],
                merges=[tuple(pair) for pair in model["merges"]],
                end_of_word_suffix=model["end_of_word_suffix"],
                cache_capacity=0,
            )
        )
        self.splitters = {"ascii": spaces, "wide": pre_tokenizers.Sequence([spaces, as_bytes])}
        vocabulary = self.full.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.reset()

    def reset(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and their run ends from 0."""
        kinds: dict[str, list[int]] = {"ascii": [], "wide": [], "other": []}
        for k, word in enumerate(words):
            kinds["ascii" if word.isalpha() and word.islower() else "wide" if is_plain(word) else "other"].append(k)
        flat: list[int] = []
        lengths: list[Sequence[int]] = []
        for kind, splitter in self.splitters.items():
            own = [words[k] for k in kinds[kind]]
            calls = [b" ".join(own[i : i + CALL_WORDS]).decode() for i in range(0, len(own), CALL_WORDS)]
            self.letters.pre_tokenizer = splitter
            for encoding in self.letters.encode_batch_fast(calls, add_special_tokens=False):
                flat += (ids := encoding.ids)
                lengths.append(np.diff(np.flatnonzero(self.closes_word[ids]), prepend=-1))
        others = [words[k].decode() for k in kinds["other"]]
        found = [e.ids for e in self.full.encode_batch_fast(others, add_special_tokens=False)]
        flat += chain.from_iterable(found)
        lengths.append([len(ids) for ids in found])
        ends = np.concatenate([[0], *lengths]).astype(np.int64).cumsum()
        place = np.empty(len(words), np.int64)
        place[[k for own in kinds.values() for k in own]] = np.arange(len(words))
        ids, sizes = take_runs(np.array(flat, np.uint32), ends, place)
        return ids, np.concatenate([[0], np.cumsum(sizes)])

    def _look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and each word's id count; new words are learnt."""
        codes = np.array([self.codes.get(w, -1) for w in words], np.int64)
        new = np.flatnonzero(codes < 0)
        fresh = [words[k] for k in new]
        ids, ends = self._encode(fresh)
        codes[new] = len(self.ends) - 1 + np.arange(len(new))
        found = take_runs(np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends[1:] + len(self.ids)]), codes)
        kept = [k for k, w in enumerate(fresh) if len(w) <= MAX_WORD_BYTES]
        ids, lengths = take_runs(ids, ends, np.array(kept, np.int64))
        self.codes.update(zip([fresh[k] for k in kept], range(len(self.codes), len(self.codes) + len(kept)), strict=True))
        self.ends = np.concatenate([self.ends, np.cumsum(lengths) + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        return found

    def encode(self, texts: Sequence[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and each text's id count.

        A null text counts as empty and so has the end id alone.
        """
        if len(self.codes) > MAX_WORDS:
            self.reset()
        lowered = pa.array([lower_case(t or b"") for t in texts], pa.large_binary())
        words = pc.ascii_split_whitespace(lowered.cast(pa.large_string()))
        numbered = words.flatten().dictionary_encode()
        # A distinct word is a run of parts, cut where a sign follows a letter.
        distinct = pa.array(cut_signs(in_lines(numbered.dictionary)), pa.large_binary())
        parts = pc.split_pattern(distinct.cast(pa.large_string()), " ")
        own = parts.flatten().dictionary_encode()
        ids, lengths = self._look_up(in_lines(own.dictionary).split(b"\n") if len(own) else [])
        ids, lengths = take_runs(ids, np.concatenate([[0], np.cumsum(lengths)]), own.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[parts.offsets.to_numpy()]
        ids, lengths = take_runs(ids, ends, numbered.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def is_plain(word: bytes) -> bool:
    """Whether normalising and splitting leave the word as it is."""
    text = word.decode()
    return text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)


def cut_signs(lines: bytes) -> list[bytes]:
    """The words of the lines with a space before each sign that follows an ASCII letter or digit."""
    if _SPECIAL in lines:
        return [w if _SPECIAL in w else _SIGN.sub(rb" \g<0>", w) for w in lines.split(b"\n")]
    return _SIGN.sub(rb" \g<0>", lines).split(b"\n")


def lower_case(text: bytes) -> bytes:
    """The text with A-Z lower-cased where that leaves the ids as they are."""
    if _SPECIAL in text:
        return text
    lower = text.lower()
    marked = [] if text.isascii() else [m.start() for m in _MARKED.finditer(text)]
    if marked:
        mixed = bytearray(lower)
        for at in marked:
            mixed[at] = text[at]
        lower = bytes(mixed)
    return lower
