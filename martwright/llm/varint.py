"""Stream VByte: variable-length integers with separate control bytes (Lemire et al., 2018).

Each value takes one to four data bytes. A control byte stores the lengths of four values, two bits
each, least significant first. Data bytes have no continuation bits, so decoding is branchless: a
lookup table maps each control byte to its lengths, and their prefix sum gives each value's offset.
"""

import numpy as np

_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values as control and data bytes, zero-padding the last group of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = _USED_BYTES.take(control, axis=0).ravel()
    return (
        control.tobytes(),
        padded.view(np.uint8).take(np.flatnonzero(byte_mask)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from control and data bytes, discarding the padding."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(codes, axis=0).ravel()
    ends = np.cumsum(lengths, dtype=np.int64)
    if len(codes) != control_size(count) or len(data) != (ends[-1] if count else 0):
        raise ValueError("the control bytes do not describe this data")
    uint32_windows = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,)).copy()
    return (uint32_windows.take(ends - lengths) & _MASKS.take(codes, axis=0).ravel())[
        :count
    ]
