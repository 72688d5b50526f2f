"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values occupies exactly ``bits`` bytes, so every group is byte-aligned. Packing and
unpacking take eight vectorized steps, one for each position in a group.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8


def packed_size(count: int | np.ndarray, bits: int) -> int | np.ndarray:
    """Return the packed size of ``count`` values in bytes. The last group is zero-padded."""
    return -(-count // GROUP_SIZE) * bits


def pack(values: np.ndarray, bits: int) -> bytes:
    if not 1 <= bits <= 32 or (len(values) and int(values.max()) >> bits):
        raise ValueError(
            f"the values do not fit in {bits} bits, or that is not within 1 to 32"
        )
    padded = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % GROUP_SIZE)
    )
    if bits in (8, 16, 32):
        return padded.astype(f"<u{bits // 8}").tobytes()
    groups = padded.reshape(-1, GROUP_SIZE)
    words = np.zeros((len(groups), 4), "<u8")
    for pos in range(GROUP_SIZE):
        word_index, shift = divmod(pos * bits, 64)
        value = groups[:, pos].astype(np.uint64)
        words[:, word_index] |= value << np.uint64(shift)
        if shift + bits > 64:
            words[:, word_index + 1] |= value >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack all values from ``data``, which can be any sequence of complete groups."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}").astype("<u4")
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    words = np.zeros((len(packed), 4), "<u8")
    words.view(np.uint8)[:, :bits] = packed
    groups = np.empty((len(packed), GROUP_SIZE), "<u4")
    for pos in range(GROUP_SIZE):
        word_index, shift = divmod(pos * bits, 64)
        value = words[:, word_index] >> np.uint64(shift)
        if shift + bits > 64:
            value |= words[:, word_index + 1] << np.uint64(64 - shift)
        groups[:, pos] = value & np.uint64(2**bits - 1)
    return groups.ravel()
