"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length are stacked into a byte matrix, one per row. Their CRC registers are updated together, with one
table lookup per column, and the checksums are scattered back into input order.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from pairsync.llm.arrays import flatten_strings, run_offsets

# The generator polynomial of CRC-32 (IEEE 802.3), with its bits reversed.
POLYNOMIAL = 0xEDB88320

_MAX_COLUMNS = 256


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(POLYNOMIAL))
    return table


_CRC_TABLE = _build_crc_table()


def crc32(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each string, matching zlib. The input must not contain nulls."""
    _, offsets = flatten_strings(strings)
    lengths = np.diff(offsets)
    order = np.argsort(
        lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    data, offsets = flatten_strings(strings.take(order))
    checksums = np.empty(len(strings), np.uint32)
    for start, end in pairwise(run_offsets(lengths[order])):
        matrix = data[offsets[start] : offsets[end]].reshape(
            end - start, lengths[order[start]]
        )
        checksums[order[start:end]] = _compute_row_checksums(matrix)
    return checksums


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _build_skip_tables() -> np.ndarray:
    """Build four lookup tables, one per register byte, that advance a register over ``_MAX_COLUMNS`` zero bytes."""
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    return _update_registers(
        registers.ravel(), np.zeros((1, _MAX_COLUMNS), np.uint8)
    ).reshape(4, 256)


_SKIP_TABLES = _build_skip_tables()


def _compute_row_checksums(matrix: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each row. Long rows are reshaped into chunks to avoid one loop iteration per byte.

    CRC is linear: the register after a chunk equals the chunk's result from a zero register, XORed with the previous
    register advanced over the same number of zero bytes.
    """
    n_rows, width = matrix.shape
    prefix_width = width % _MAX_COLUMNS
    registers = _update_registers(
        np.full(n_rows, 0xFFFFFFFF, np.uint32), matrix[:, :prefix_width]
    )
    if width > prefix_width:
        chunks = matrix[:, prefix_width:].reshape(-1, _MAX_COLUMNS)
        for chunk_crcs in (
            _update_registers(np.zeros(len(chunks), np.uint32), chunks)
            .reshape(n_rows, -1)
            .T
        ):
            register_bytes = registers.astype("<u4").view(np.uint8).reshape(n_rows, 4)
            registers = (
                np.bitwise_xor.reduce(
                    _SKIP_TABLES[np.arange(4), register_bytes], axis=1
                )
                ^ chunk_crcs
            )
    return ~registers
