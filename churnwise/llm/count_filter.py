"""Counting quotient filters: exact counters for pairs of ids, stored in a few bytes each.

A pair is permuted by an invertible function, which spreads pairs evenly over all numbers. Its
leading bits choose a block, the next ones are the quotient, and the rest is the remainder. A
filter holds one block: quotients as run lengths in unary, remainders in full. So nothing is
lost, unlike in a filter that keeps a hash: ``unpermute`` gives the pairs back.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<IBB")
_LARGE = 255  # counters from here on take eight bytes


def _mixed(x: np.ndarray, bits: int) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - bits)


def permute(first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A one-to-one map of pairs of ``bits``-bit numbers (1 to 64) onto such pairs: a Feistel network."""
    for _ in range(3):
        first, second = second, first ^ _mixed(second, bits)
    return first, second


def unpermute(first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(3):
        first, second = second ^ _mixed(first, bits), first
    return first, second


def split_key(first: np.ndarray, second: np.ndarray, bits: int, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and 64-bit key within the block of permuted pairs."""
    if 2 * bits - block_bits > 64:
        raise ValueError(f"Pairs of {bits}-bit ids don't fit {1 << block_bits} blocks of 64-bit keys")
    low = np.uint64(bits - block_bits)
    if bits - block_bits == 64:
        return np.zeros(len(first), "u8"), first
    return first >> low, ((first & ((np.uint64(1) << low) - np.uint64(1))) << np.uint64(bits)) | second


def join_key(block: int, keys: np.ndarray, bits: int, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted pairs again, from what ``split_key`` gives."""
    second = keys & np.uint64((1 << bits) - 1)
    return (keys >> np.uint64(bits)) | np.uint64(block << (bits - block_bits)), second


def pack_counts(keys: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """The filter of ascending distinct ``keys`` below 2**width and their ``counts`` (1 or more)."""
    whole = min(8, max(0, -(-(width - len(keys).bit_length()) // 8)))  # bytes of a remainder
    quotient_bits = max(0, width - 8 * whole)
    quotients = (keys >> np.uint64(8 * whole) if whole < 8 else np.zeros(len(keys), "u8")).astype("i8")
    runs = np.zeros(len(keys) + (1 << quotient_bits), bool)
    runs[quotients + np.arange(len(keys))] = True
    remainders = keys.astype("<u8").view("u1").reshape(-1, 8)[:, :whole]
    return b"".join([
        _HEADER.pack(len(keys), quotient_bits, whole), np.packbits(runs).tobytes(), remainders.tobytes(),
        np.minimum(counts, _LARGE).astype("u1").tobytes(), counts[counts >= _LARGE].astype("<u8").tobytes(),
    ])


def unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter."""
    n, quotient_bits, whole = _HEADER.unpack_from(data)
    at = _HEADER.size
    size = n + (1 << quotient_bits)
    runs = np.unpackbits(np.frombuffer(data, "u1", -(-size // 8), at), count=size).astype(bool)
    at += -(-size // 8)
    keys = np.zeros((n, 8), "u1")
    keys[:, :whole] = np.frombuffer(data, "u1", n * whole, at).reshape(n, whole)
    keys = keys.view("<u8").ravel()
    if whole < 8:
        keys |= (np.flatnonzero(runs) - np.arange(n)).astype("u8") << np.uint64(8 * whole)
    at += n * whole
    counts = np.frombuffer(data, "u1", n, at).astype("i8")
    counts[counts == _LARGE] = np.frombuffer(data, "<u8", -1, at + n)
    return keys, counts


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal keys: distinct keys in order, their sums, and the place of each given key there."""
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct), "i8")
    np.add.at(totals, place, counts)
    return distinct, totals, place
