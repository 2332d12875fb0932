"""Token ids of whole texts.

Texts in common Latin and Cyrillic characters are encoded by a library that merges
byte pairs by rank, which is fast.  It gives the same ids as the tokenizer file where
the file's ids rise with the order of its merges and its pieces are cut by the usual
byte-level pattern; both are checked.

All other texts go through the tokenizer itself, with the ids of words remembered.  A
byte-level pre-tokenizer always starts a new piece at a single space or line break
between other characters, and merges never cross pieces.  So the ids of a text are the
ids of its words, each with the space before it, one after the other.  Texts with other
white space are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# White space next to white space, or other than space and line break.
_IRREGULAR = re.compile(r"[ \n][ \n]|[^\S \n]")
# Any character but those that every version of the pattern takes for the same kind.
_UNUSUAL = re.compile(r"[^\t\n -~\u00A1-\u024F\u0410-\u044F\u2013\u2014\u2018-\u201E\u2026\u20AC]")
# How a byte-level pre-tokenizer cuts a text.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unseen words encoded in one call.
_CALL_WORDS = 500


class _Words:
    """Ids of words that follow a separator; the words in use outlive the rare ones."""

    def __init__(self, tokenizer, separator: str, keep: bool, max_words: int) -> None:
        self._tokenizer, self._separator, self._keep, self._half = tokenizer, separator, keep, max_words // 2
        mark = tokenizer.encode(f"{separator}.", add_special_tokens=False).tokens[0][0]
        self._opens = np.zeros(tokenizer.get_vocab_size(), bool)
        self._opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(mark)]] = True
        self._old: dict[str, bytes] = {}
        self.ids: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Make ``ids`` hold every one of ``words``."""
        if len(self.ids) > self._half:
            self._old, self.ids = self.ids, {}
        unseen = [w for w in words if w not in self.ids]
        known = {w: self._old[w] for w in unseen if w in self._old}
        self.ids.update(known)
        fresh = [w for w in unseen if w and w not in known]
        calls = [fresh[i : i + _CALL_WORDS] for i in range(0, len(fresh), _CALL_WORDS)]
        texts = [self._separator + self._separator.join(call) for call in calls]
        for call, encoding in zip(calls, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            starts = np.flatnonzero(self._opens[ids])
            ends = np.append(starts[1:], len(ids)) * 4
            raw = ids.tobytes()
            starts = (starts if self._keep else starts + 1) * 4
            self.ids.update(zip(call, [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]))
        if "" in words:
            self.ids[""] = encode_whole(self._tokenizer, self._separator) if self._keep else b""


def encode_whole(tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


def _ranked(tokenizer):
    """The tokenizer's vocabulary as merge ranks; None where its ids do not rise with its merges."""
    import tiktoken

    state = json.loads(tokenizer.to_str())
    model, cut = state["model"], state["pre_tokenizer"] or {}
    plain = cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True)
    if model["type"] != "BPE" or state["normalizer"] or not plain:
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Byte-level vocabularies write each byte as a visible character: itself, or one from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in state["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str, max_words: int = 800_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._line_break = encode_whole(self._tokenizer, "\n")
        self._openers = _Words(self._tokenizer, "\n", False, max_words // 4)
        self._others = _Words(self._tokenizer, " ", True, max_words)
        self._ranked = _ranked(self._tokenizer)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        usual = [self._ranked is not None and not _UNUSUAL.search(t) and not self._special.search(t) for t in texts]
        others = iter(self._encode_words([t for t, fast in zip(texts, usual) if not fast]))
        return [
            self._ranked.encode_to_numpy(t, disallowed_special=()).astype(np.uint32).tobytes() if fast else next(others)
            for t, fast in zip(texts, usual)
        ]

    def _encode_words(self, texts: Sequence[str]) -> list[bytes]:
        split = [None if _IRREGULAR.search(t) else [line.split(" ") for line in t.split("\n")] for t in texts]
        lines = [line for text in split if text for line in text]
        self._openers.learn({line[0] for line in lines})
        self._others.learn({w for line in lines for w in line[1:]})
        opener, other = self._openers.ids.__getitem__, self._others.ids.__getitem__
        return [
            encode_whole(self._tokenizer, text) if words is None
            else self._line_break.join([opener(line[0]) + b"".join(map(other, line[1:])) for line in words])
            for text, words in zip(texts, split)
        ]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The encoder of this process: later tasks of a worker know the words of the earlier ones."""
    return Encoder(path)
