"""Text operators hold little beside their results."""

import os
import tracemalloc

from readykit.llm import language
from readykit.llm.packing import TokenEncoder


def peak_mb(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_many_different_words_are_learned_in_little_memory():
    texts = [" ".join(f"w{i * 7919 % 1_000_003:x}{k}" for i in range(k * 30_000, (k + 1) * 30_000)) for k in range(2)]
    model, peak = peak_mb(lambda: language.fit_labeller(texts, ["a", "b"], rounds=0))
    assert model.languages == ["a", "b"]
    assert peak < 60


def test_encoding_lets_go_of_the_words_of_finished_texts():
    encoder = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = " ".join(["some", "Words,", "unseen", "before", "unseen"] * 1000)
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    first = encoder.encode([None, text, "new once new"])
    assert [memoryview(i).cast("H").tolist() for i in first[:2]] == [[], whole]
    packed, peak = peak_mb(lambda: encoder.encode([text] * 200))
    assert packed == first[1:2] * 200
    assert peak < 10
