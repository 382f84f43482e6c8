"""The BPE transducer against the tokenizers library, whose vocabulary file it reads."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pharmalloc.llm import bpe, packing


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))


def odd_texts() -> list[str]:
    """Made-up texts: extremes by hand, and random mixes of few characters that merge in many ways."""
    draw = random.Random(1)
    extremes = ["", " ", "  a", "a  ", "a\n\n b", "x" * 70_000, " " * 70_000 + "y", "word " * 30_000, "<|endoftext|> a", "don't we'll 12 345!!  ??", "\x1c \x85 z"]
    return extremes + ["".join(draw.choices("ab  \n'st1!é漢 ", k=draw.randint(1, 60))) for _ in range(2000)]


def test_ids_equal_the_library(library):
    encoder = bpe.Bpe(bpe.tokenizer_source())
    for text, ids in encoder.encode_all([None, *odd_texts()]):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert "".join(encoder.decode(ids)) == text


def test_words_merged_together_equal_words_merged_alone():
    encoder = bpe.Bpe(bpe.tokenizer_source())
    words = [w.encode() for text in odd_texts() for w in text.split(" ") if 0 < len(w) < 200]
    together = encoder.merge_all(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in together] == [encoder.merge(w) for w in words]
    assert encoder.merge_all([]) == []


def test_compiled_encoder_equals_the_library(library):
    source = bpe.tokenizer_source()
    assert all(packing.has_blanks(t) == bool(packing.BLANKS.search(t)) for t in [*odd_texts(), "a　 b", "\xa0 ", "a\u3000b"])
    for text in odd_texts() + ["a  <|endoftext|>  b", "a \n\n<|endoftext|>\n\n b", "a　　b \xa0 c"]:
        assert packing.token_ids(text, source).tolist() == library.encode(text, add_special_tokens=False).ids
    # Looking ahead makes the compiled matching slow.
    assert "(?" not in packing.PRETOKEN
