"""Ids by the word table equal those of whole texts, and the table stays small."""

import os
import random

from tokenizers import Tokenizer

from spark_demand.llm.word_ids import MAX_WORD_BYTES, WordEncoder, tokenizer_json

# Letters, marks and signs that the tokenizer treats in different ways, put together at random.
SIGNS = [*"aabcdeHTWYJ'stvemrl.,!&$<|>0123éßİIıΣς中文か゚ \n\t\x1c\x85\xa0", "̱", "̈", "̊", "̸", "<|endoftext|>", "'ll", "½"]


def test_ids_equal_those_of_whole_texts():
    draw = random.Random(5)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = WordEncoder(tokenizer_json())
    for _ in range(40):
        texts = [None, "", *("".join(draw.choices(SIGNS, k=draw.randint(0, 40))) for _ in range(100))]
        ids, counts = encoder.encode([t and t.encode() for t in texts], 7)
        want = [[*whole.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_long_words_are_not_remembered():
    draw = random.Random(6)
    # Made-up text in a script without spaces: every line is one long word.
    lines = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(200)) for _ in range(500)]
    encoder = WordEncoder(tokenizer_json())
    _, counts = encoder.encode([line.encode() for line in lines], 1)
    assert counts.min() > 200
    assert not encoder.codes and not len(encoder.ids)
    encoder.encode([b"short words"], 1)
    assert max(map(len, encoder.codes)) <= MAX_WORD_BYTES
