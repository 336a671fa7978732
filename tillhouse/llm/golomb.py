"""Golomb-Rice coding of sorted integers.

Deltas between sorted random hashes are geometrically distributed, so this encoding is near-optimal at about
log2(mean delta) + 1.5 bits per value. The remainder bits of all deltas are stored first, followed by the unary
quotients, so both encoding and decoding can be vectorized.
"""

import math
import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(values[-1]) / len(values) if len(values) else 0
    remainder_bits = round(math.log2(max(mean_delta * math.log(2), 1)))
    bits = np.unpackbits(
        deltas.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    stop_positions = np.cumsum((deltas >> remainder_bits) + 1) - 1
    unary = np.zeros(stop_positions.max(initial=-1) + 1, np.uint8)
    unary[stop_positions] = 1
    return (
        _HEADER.pack(len(values), remainder_bits)
        + np.packbits(np.append(bits[:, :remainder_bits], unary)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into sorted integers."""
    count, remainder_bits = _HEADER.unpack_from(encoded)
    bitstream = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :remainder_bits] = bitstream[: count * remainder_bits].reshape(
        count, remainder_bits
    )
    quotients = (
        np.diff(np.flatnonzero(bitstream[count * remainder_bits :]), prepend=-1) - 1
    )
    return np.cumsum(
        quotients << remainder_bits | np.packbits(bits, bitorder="little").view("<i8")
    )
