"""Token ids of whole texts under byte-pair vocabularies: word-level ones, with a memory for words seen before, and byte-level ones."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words in plain Latin letters, digits and signs are the same in NFC and lose nothing in lower-casing.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")


_WORD_END, _ITEM_END = "\0", "\1"
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Ids of a text as little-endian unsigned 32-bit bytes, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    The vocabulary must drop white space and split at it, so that a text's ids are its words' ids in a row.  Plain new
    words of a text are encoded together from the vocabulary's merges; others go through the tokenizer itself.  Ids of up
    to ``2 * remembered`` words are kept; words that stay in use outlive others.
    """

    def __init__(self, definition: str, remembered: int = 100_000):
        self.whole = Tokenizer.from_str(definition)
        self.merges, self.ids_by_rank, self.item_end = _merge_table(json.loads(definition)["model"])
        self.remembered = remembered
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain = []
        for word in words:
            if _PLAIN.fullmatch(word) and "<|" not in word:
                plain.append(word)
            else:
                self.recent[word] = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if not plain:
            return
        parts = [word.lower() if word.isalpha() else _WORD_END.join(_SPLIT.findall(word.lower())) for word in plain]
        joined = f"{_WORD_END}{_ITEM_END}{_WORD_END}".join([*parts, ""])
        ranks = np.array(self.merges.encode_ordinary(joined))
        ends = np.flatnonzero(ranks == self.item_end)
        ids = self.ids_by_rank[ranks].tobytes()
        start = 0
        for word, end in zip(plain, ends.tolist(), strict=True):
            self.recent[word] = ids[4 * start : 4 * end]
            start = end + 1

    def ids(self, text: str) -> bytes:
        recent, older = self.recent, self.older
        words = text.replace("\n", " ").split(" ")
        new = {word for word in words if word not in recent}
        if new:
            recent.update({word: older[word] for word in new if word in older})
            self._learn([word for word in new if word not in older])
        out = b"".join([recent[word] for word in words])
        if len(recent) > self.remembered:
            self.older, self.recent = recent, {"": b""}
        return out


def _printed_bytes() -> dict[str, int]:
    """The byte behind each character of a vocabulary: itself where printable, else the next free character from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_table(model: dict) -> tuple[tiktoken.Encoding, np.ndarray, int]:
    """An encoder for words that end in a zero byte, the vocabulary's id of each of its ranks, and the rank of an item's end."""
    byte_of = _printed_bytes()
    suffix = model["end_of_word_suffix"]

    def as_bytes(token: str) -> bytes:
        return bytes(byte_of[c] for c in token.removesuffix(suffix)) + b"\0" * token.endswith(suffix)

    ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 255 + b for b in range(1, 256)}
    for left, right in model["merges"]:
        ranks.setdefault(as_bytes(left + right), len(ranks))
    ids = np.zeros(len(ranks), "<u4")
    for token, number in model["vocab"].items():
        if all(c in byte_of for c in token.removesuffix(suffix)) and (own := as_bytes(token)) in ranks:
            ids[ranks[own]] = number
    encoder = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return encoder, ids, ranks[b"\1\0"]


#: How byte-level vocabularies split a text before merging bytes.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single blank between other characters always starts a new token, so a text may be cut there.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class ByteTokenizer:
    """Ids of a text as unsigned 32-bit integers, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    The vocabulary must be byte-level, with ids that rise in the order of its merges.  Texts longer than ``stretch``
    characters are encoded in stretches, so that memory beside the ids stays bounded.
    """

    def __init__(self, definition: str, stretch: int = 1 << 20):
        parsed = json.loads(definition)
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        byte_of = _printed_bytes()
        ranks = {bytes(byte_of[c] for c in token): number for token, number in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.stretch = stretch

    def ids(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while start < len(text) or not parts:
            cut = _SAFE_CUT.search(text, start + self.stretch) if start + self.stretch < len(text) else None
            end = cut.start() if cut else len(text)
            parts.append(self.encoding.encode_to_numpy(text[start:end], allowed_special="all"))
            start = end
        return np.concatenate(parts).astype("<u4") if len(parts) > 1 else parts[0].astype("<u4")


class Vocabulary:
    """A vocabulary's definition, and its tokenizer, built where it is first used.

    As a broadcast value it serves all tasks of a Python worker and goes, with all remembered words, when the worker turns
    to another stage.
    """

    def __init__(self, path: str, kind: type[WordTokenizer] | type[ByteTokenizer]):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.kind = kind

    @cached_property
    def tokenizer(self) -> WordTokenizer | ByteTokenizer:
        return self.kind(self.definition)
