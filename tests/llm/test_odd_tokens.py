"""Token ids and offsets of unusual texts, all made up for the tests, against the tokenizers themselves."""

import os

import numpy as np
import pytest

from rillet.llm import token_counts
from rillet.llm.tokens import WordEncoder, tokenizer_json


def test_word_ids_equal_the_tokenizers_on_random_text():
    encoder = WordEncoder(tokenizer_json(None, "word_bpe_49k.json"))
    rng = np.random.default_rng(8)
    letters = list("aZİıßΣσÉ́ก中9.,!?;:#$%&*|'- \n")
    texts = ["GAZETESİ, İ. İ", *("".join(rng.choice(letters, 40)) for _ in range(400))]
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist() == want, text


@pytest.fixture(scope="module")
def spans():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return token_counts.SpanEncoder(f.read())


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
@pytest.mark.parametrize("after", ["", "word", "."])
def test_long_white_space_is_cut_as_the_pattern_does(spans, space, after):
    text = "one" + space * 100_000 + after
    want = np.cumsum(spans.sizes[spans.encoding.encode_to_numpy(text)])
    assert spans.ends(text).tolist() == want.tolist()


def test_very_long_white_space(spans):
    text = "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000
    assert spans.ends(text)[-1] == len(text)
