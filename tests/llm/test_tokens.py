"""Fast encodings equal those of the tokenizer itself, whatever characters and white space a text has."""

from __future__ import annotations

import random

from coldvault.llm.packing import default_tokenizer
from coldvault.llm.tokens import Encoder, encode_whole

PARTS = [
    "a", "b ", "\n", " ", "\t", "é", "  ", "x y", "word ", " The", "'s", "l'été", "12", "3.5%", " ", "\xa0", "🎁", "Привет ", "ß",
    "…", "—", "\r\n", "<|endoftext|>", "\x1c", "中文", "ঢাকা ", "ﬁ", "́", "don't ", "#!$ ", "Ǆ", "²", "½",
]


def test_any_mixture_of_characters_keeps_its_ids():
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS[: rng.choice((12, 20, len(PARTS)))], k=rng.randint(0, 14))) for _ in range(8000)]
    texts += ["", " ", "\n", " a", "a ", "word " * 5000]
    encoder = Encoder(default_tokenizer(), max_words=3000)
    assert encoder._ranked is not None
    wrong = [t for t, ids in zip(texts, encoder.encode(texts)) if ids != encode_whole(encoder._tokenizer, t)]
    assert not wrong, wrong[:5]
