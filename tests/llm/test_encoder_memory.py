"""Test that the encoder caches words without allocating a Python object per word."""

import sys
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer

from emberkit.llm.tokens import Encoder
from tests.llm.test_packing import vocabulary


def test_word_cache_avoids_per_word_objects_and_preserves_token_ids():
    # These words are synthetic test data.
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    encoder = Encoder(vocabulary())
    tokenizer = Tokenizer.from_file(vocabulary())
    encoder.encode(pa.array([" ".join(words[::50])]))
    baseline_blocks = sys.getallocatedblocks()
    encoder.encode(pa.array([" ".join(words)]))
    assert sys.getallocatedblocks() - baseline_blocks < len(words) / 4

    text = " ".join([*words[::-40], "Unseen", "12,5"])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text]))[0].tolist() == expected
