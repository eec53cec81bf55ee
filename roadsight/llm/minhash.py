"""Word shingles of texts and their SuperMinHash signatures.

SuperMinHash (Ertl, 2017) gives every element a permutation of the signature's
slots and lets it bid for one slot per step, in the order of its permutation.
A slot keeps the lowest bid of the first step that reached it, so bids of later
steps cannot win and a text is done as soon as all its slots are taken: after
two or three steps for texts of usual length.  The ranks of one element are
correlated, which lowers the variance of the estimated similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roadsight.llm.text import gram_hashes, mix, split_words, word_hashes

#: Slots that elements bid for; a prime, so that every stride visits all of them.
SLOTS = 131
BANDS, ROWS = 32, 4
SHINGLE = 5


def shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: number of the text and hash, sorted by both.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    words = split_words(column, lower=True)
    hashes = word_hashes(words)
    text = words.text_of()
    grams = gram_hashes(hashes, size)
    whole = text[:len(grams)] == text[size - 1:] if len(grams) else np.zeros(0, bool)
    count = np.diff(words.first)
    owner, value = [text[:len(grams)][whole]], [grams[whole]]
    for length in range(1, size):
        few = np.flatnonzero(count == length)
        if len(few):
            owner.append(few)
            value.append(mix(gram_hashes(hashes, length)[words.first[few]] + np.uint64(length)))
    owner, value = np.concatenate(owner), np.concatenate(value)
    order = np.argsort(value)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(column) < 65536 else np.int64), kind="stable")]
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def signatures(owner: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """The SuperMinHash signature of every text, one row each."""
    taken = np.full(texts * SLOTS, np.iinfo(np.uint64).max)
    stride = (mix(value + np.uint64(1)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slot = (mix(value + np.uint64(2)) % np.uint64(SLOTS)).astype(np.int64)
    closed = np.zeros(texts * SLOTS, bool)
    for step in range(SLOTS):
        at = owner * SLOTS + slot
        free = ~closed[at]
        np.minimum.at(taken, at[free], mix(value[free] ^ np.uint64(step * 0x632BE59BD9B4E019 % 2**64)))
        closed[at] = True
        going = ~closed.reshape(-1, SLOTS).all(axis=1)[owner]
        if not going.any():
            break
        owner, value, stride = owner[going], value[going], stride[going]
        slot = (slot[going] + stride) % SLOTS
    return taken.reshape(-1, SLOTS)


def bands(signature: np.ndarray) -> np.ndarray:
    """One key per band of every signature; texts that share a key are candidates."""
    rows = signature[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for row in range(ROWS):
        key = mix(key + rows[:, :, row])
    return key


def overlaps(left: pa.Array, right: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that the texts of each pair share, and shingles that either has."""
    (own, a), (other, b) = shingles(left, size), shingles(right, size)
    pair, value = np.concatenate((own, other)), np.concatenate((a, b))
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    twice = (pair[1:] == pair[:-1]) & (value[1:] == value[:-1])
    shared = np.bincount(pair[1:][twice], minlength=len(left))
    return shared, np.bincount(pair, minlength=len(left)) - shared
