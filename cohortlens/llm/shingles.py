"""Hashes of all word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

U = np.uint64
#: The five 64-bit primes of XXH64.
P1, P2, P3, P4, P5 = map(U, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Bytes that separate words: space and 0x09 to 0x0D.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SHORT = 96


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << U(by)) | (x >> U(64 - by))


def _round(lane, word: np.ndarray) -> np.ndarray:
    return _turn(lane + word * P2, 31) * P1


def _hash_equal(words: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """XXH64 of slices of one length; ``words[i]`` holds the eight bytes from i."""
    seed, done = U(seed), 0
    if length >= 32:
        lanes = [np.full(len(at), x) for x in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        while length - done >= 32:
            lanes = [_round(lane, words[at + (done + 8 * i)]) for i, lane in enumerate(lanes)]
            done += 32
        h = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            h = (h ^ _round(U(0), lane)) * P1 + P4
    else:
        h = np.full(len(at), seed + P5)
    h += U(length)
    while length - done >= 8:
        h = _turn(h ^ _round(U(0), words[at + done]), 27) * P1 + P4
        done += 8
    if length - done >= 4:
        h = _turn(h ^ ((words[at + done] & U(0xFFFFFFFF)) * P1), 23) * P2 + P3
        done += 4
    for i in range(done, length):
        h = _turn(h ^ ((words[at + i] & U(0xFF)) * P5), 11) * P1
    h = (h ^ (h >> U(33))) * P2
    h = (h ^ (h >> U(29))) * P3
    return h ^ (h >> U(32))


def hash_slices(text: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of ``text[start:end]`` for every pair; slices of one length go
    through each step together."""
    padded = text + bytes(8)
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    lengths, out = ends - starts, np.empty(len(starts), U)
    order = np.argsort(np.minimum(lengths, SHORT + 1).astype(np.uint8), kind="stable")
    cuts = np.searchsorted(lengths[order], np.arange(SHORT + 2)) if (lengths <= SHORT).all() else np.searchsorted(
        np.minimum(lengths, SHORT + 1)[order], np.arange(SHORT + 2)
    )
    with np.errstate(over="ignore"):
        for n in range(SHORT + 1):
            if cuts[n + 1] > cuts[n]:
                own = order[cuts[n]:cuts[n + 1]]
                out[own] = _hash_equal(words, starts[own], n, seed)
    for i in order[cuts[-1]:]:
        out[i] = xxhash.xxh64_intdigest(text[starts[i]:ends[i]], seed)
    return out


def _pieces(text: bytes, size: int, overlap: int) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that are cut at spaces, each
    starting with the last ``overlap`` words of the one before."""
    if len(text) <= size:
        yield text
        return
    tail: list[bytes] = []
    at = 0
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        words = text[at:end].split()
        at = end
        if words:
            yield b" ".join(tail + words)
            tail = (tail + words)[-overlap:] if overlap else []


def shingle_hashes(texts: list[bytes], width: int, seed: int = 42, block: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (number of the text, hash) for every shingle of ``width``
    words, repeats included.  Words are split at ASCII white space and A-Z is
    lower-cased.  A text with fewer words is one shingle; one without words has
    none.  Blocks follow the texts' order; a long text fills several."""
    held: list[tuple[int, bytes, bool]] = []
    size = 0
    for i, text in enumerate(texts):
        for j, piece in enumerate(_pieces(text, 2 * block, width - 1)):
            held.append((i, piece, j > 0))
            size += len(piece)
            if size >= block:
                yield _block(held, width, seed)
                held, size = [], 0
    if held:
        yield _block(held, width, seed)


def _block(held: list[tuple[int, bytes, bool]], width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b" ".join([b"", *(t for _, t, _ in held), b""]).lower(), np.uint8)
    space = SPACE[raw]
    # One space after each word and nothing else between words.
    keep = ~space
    keep[1:] |= ~space[:-1]
    owner_ends = np.cumsum([len(t) + 1 for _, t, _ in held])
    word_ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    words_until = np.searchsorted(word_ends, owner_ends, "right")
    text = np.where(space, np.uint8(32), raw)[keep].tobytes()
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    counts = np.diff(words_until, prepend=0)
    # A later piece of a text with nothing new but its overlap has no shingle.
    again = np.array([a for _, _, a in held])
    shingles = np.where(counts >= width, counts - width + 1, (counts > 0) & ~again)
    part = np.repeat(np.arange(len(held)), shingles)
    first = np.arange(len(part)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + (words_until - counts)[part]
    last = np.minimum(first + width, words_until[part]) - 1
    starts = np.where(first > 0, ends[first - 1] + 1, 0)
    return np.array([i for i, _, _ in held])[part], hash_slices(text, starts, ends[last], seed)
