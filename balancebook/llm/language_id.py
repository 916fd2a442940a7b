"""Language identification by cross-parsing entropy.

For each language a suffix automaton of sample text finds, from any point of a
document, the longest match with the sample.  A document is cut into such phrases;
few and long phrases mean a similar language.  Phrase counts are normalised by the
logarithm of the sample's size, so that a larger sample has no advantage, and the
language with the lowest count wins (ties: the smaller name).

Letters are compared in lower case; other characters count as one blank.  Long texts
are parsed in pieces of fixed length, side by side, over their whole length.  NULL
texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm import texts
from balancebook.llm.samples import labelled_texts

UNKNOWN = "und"
#: Symbols whose transitions are stored for every state: blanks, unknown letters and the most frequent letters.
#: Those of rarer letters, of which some scripts have thousands, are stored only where they exist.
WIDTH = 64
PIECE = 256


def symbol_table(samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """The symbol of every code point: 0 for non-letters, 1 for letters of no sample, then the samples' letters, frequent ones first."""
    counts = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
    known = {c: i + 2 for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))}
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = known.get(c.lower(), 1)
    return table


def to_symbols(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of code points without repeated blanks, and the mask of the code points that stay."""
    symbols = table[codes]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    return symbols[keep], keep


def phrase_steps(sample: np.ndarray, width: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Transitions of the sample's suffix automaton, by ``state * width + symbol``, as ``next state * 2 + new phrase``.

    Where no match goes on, the symbol starts a new phrase from the root.  Transitions by symbols from ``width`` on
    come apart, for ``rare_steps``: sorted keys of state and symbol, and next states.
    """
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in sample.tolist():
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        old = following[state][symbol]
        if length[old] == length[state] + 1:
            link[new] = old
            continue
        copy = len(following)
        following.append(dict(following[old]))
        link.append(link[old])
        length.append(length[state] + 1)
        link[old] = link[new] = copy
        while state >= 0 and following[state].get(symbol) == old:
            following[state][symbol] = copy
            state = link[state]
    steps = np.empty((len(following), width), np.int32)
    steps[:] = [2 * following[0].get(symbol, 0) + 1 for symbol in range(width)]
    at = np.repeat(np.arange(len(following)), [len(x) for x in following])
    pairs = np.array([pair for x in following for pair in x.items()], np.int64).reshape(-1, 2)
    rare = pairs[:, 0] >= width
    steps[at[~rare], pairs[~rare, 0]] = 2 * pairs[~rare, 1]
    keys = np.append(_rare_keys(at[rare], pairs[rare, 0]), np.iinfo(np.int64).max)
    order = np.argsort(keys)
    return steps.ravel(), (keys[order], np.append(pairs[rare, 1], 0)[order])


def _rare_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (states << 21) | symbols


def rare_steps(rare: tuple[np.ndarray, np.ndarray], states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Steps as in ``phrase_steps`` from ``states`` by symbols that its table doesn't hold."""
    keys, following = rare
    steps = np.ones(len(states), np.int64)
    symbols = symbols.astype(np.int64)
    root = np.searchsorted(keys, symbols)
    known = np.flatnonzero(keys[root] == symbols)  # other letters aren't in the sample
    wanted = _rare_keys(states[known], symbols[known])
    at = np.searchsorted(keys, wanted)
    steps[known] = np.where(keys[at] == wanted, 2 * following[at], 2 * following[root[known]] + 1)
    return steps


class Parsers:
    """What parses texts by the samples of each language, built where it is first used.

    As a broadcast value it serves all tasks of a Python worker and goes when the worker turns to another stage.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.samples = samples

    @cached_property
    def tables(self) -> tuple[np.ndarray, list[tuple[np.ndarray, tuple[np.ndarray, np.ndarray], float]]]:
        """The symbol table, and per language the transitions and the logarithm of the sample's size."""
        table = symbol_table(self.samples)
        parsers = []
        for _, text in self.samples:
            sample, _ = to_symbols(np.frombuffer(text.encode("utf-32-le"), np.uint32), table)
            parsers.append((*phrase_steps(sample, WIDTH), float(np.log2(len(sample) + 2))))
        return table, parsers


def phrase_rates(data: np.ndarray, offsets: np.ndarray, known: Parsers) -> np.ndarray:
    """Normalised phrases per symbol of each text (row) under each language (column)."""
    table, parsers = known.tables
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    symbols, keep = to_symbols(np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32), table)
    kept = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    bounds = kept[np.minimum(chars[offsets], len(keep))]
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE)
    rows = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(sizes[rows] - nth * PIECE, PIECE)
    order = np.argsort(-lengths, kind="stable")
    rows, lengths, starts = rows[order], lengths[order], (bounds[rows] + nth * PIECE)[order]
    active = np.searchsorted(-lengths, -np.arange(PIECE), "left")  # pieces longer than each position
    padded = np.concatenate([symbols, np.zeros(PIECE, np.int32)])
    columns = np.ascontiguousarray(padded[starts[None, :] + np.arange(PIECE)[:, None]]) if len(starts) else np.zeros((PIECE, 0), np.int32)
    seldom = [np.flatnonzero(columns[t, : active[t]] >= WIDTH) for t in range(PIECE)]
    common = np.where(columns < WIDTH, columns, 1).astype(np.uint8)
    rates = np.zeros((len(sizes), len(parsers)))
    for j, (steps, rare, log_size) in enumerate(parsers):
        state, phrases = np.zeros(len(rows), np.int64), np.ones(len(rows), np.int64)
        for t in range(PIECE):
            if not (n := active[t]):
                break
            step = steps[state[:n] * WIDTH + common[t, :n]]
            if len(at := seldom[t]):
                step[at] = rare_steps(rare, state[at], columns[t, at])
            state[:n] = step >> 1
            phrases[:n] += step & 1
        rates[:, j] = np.bincount(rows, phrases, minlength=len(sizes)) * log_size / np.maximum(sizes, 1)
    return rates


def language_samples(docs: DataFrame, per_language: int = 60, max_chars: int = 30_000) -> tuple[tuple[str, str], ...]:
    """(language, sample text) pairs: up to ``per_language`` labelled documents outside the held-out fold, in order of their
    hashed ids, joined and ended at ``max_chars`` characters."""
    rows = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language, max_chars).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        found.setdefault(row.label, []).append(row.text)
    return tuple((name, "\n".join(found[name])[:max_chars]) for name in sorted(found))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: by how much the next best language needs more phrases, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(Parsers(samples))
    names = [name for name, _ in samples]
    fresh = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = np.concatenate([phrase_rates(data, offsets, shared.value) for _, data, offsets in texts.blocks(batch.column("text"))]
                                   or [np.zeros((0, len(names)))])
            best = rates.argmin(axis=1)
            ranked = np.sort(rates, axis=1)
            margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(names) > 1 else np.ones(len(rates))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([names[i] for i in best], pa.string()), pa.array(np.clip(margin, 0, 1))],
                                             [*batch.schema.names, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))
    rest = docs.select(*fresh).where(~lettered).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    if not names:
        return rest
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*fresh).schema)
    return docs.select(*fresh).where(lettered).mapInArrow(judge, f"{kinds}, lang_pred string, score double").unionByName(rest)
