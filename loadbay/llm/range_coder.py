"""An adaptive context-mixing range coder for blocks of token ids.

Each id is encoded with a mixture of three models: the id frequencies seen so far (order 0), a prediction from the
previous id (order 1), and a prediction from the previous two (order 2). Each context learns both its predicted symbol
and that prediction's mixing weight. The model is reset for every block, so blocks decode independently.

Arithmetic coding is sequential, which is slow in NumPy. To vectorize it, a block is split into lanes that advance in
lockstep, each with its own coder state but all updating one shared model. The block layout is little-endian:

    header      id count, ids per lane, size of the tables, CRC-32 of the ids
    tables      compressed: the digit count of each lane, then the sorted distinct ids, delta-encoded
    digits      32 bits each, concatenated in lane order
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_DISTINCT_IDS = (1 << 19) - 1

_HEADER = struct.Struct("<IHII")
_DIGIT_BITS = 32
_RANGE_FLOOR_BITS = 30
_FULL_RANGE = 1 << (_RANGE_FLOOR_BITS + _DIGIT_BITS)

_WEIGHT_BITS = 10
_WEIGHT_ONE = 1 << _WEIGHT_BITS
_MIN_COUNT_BITS = 16
_PAIR_SLOTS = 1 << 18
_PAIR_MULTIPLIER = 40503
# After each symbol, a weight moves a quarter of the way toward its order's share of that symbol's probability. A
# prediction is replaced once its weight decays to the floor.
_LEARNING_SHIFT = 2
_REWARD = np.float32((_WEIGHT_ONE >> _LEARNING_SHIFT) - 1)
_WEIGHT_FLOOR = 16
_INITIAL_PREDICTION_WEIGHT = 48


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded or fails checksum validation."""


class _ContextTable:
    """The predicted next symbol and its weight for each context of one order, bit-packed into one integer."""

    def __init__(self, n_contexts: int):
        self.entries = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self.contexts, self.entry = contexts, self.entries.take(contexts)
        self.guess, self.weight = self.entry >> _WEIGHT_BITS, self.entry & (
            _WEIGHT_ONE - 1
        )

    def learn(self, reward: np.ndarray, new_entry: np.ndarray) -> None:
        """Update the weights and replace stale predictions. If lanes share a context, only the last update applies."""
        entry = self.entry + reward - (self.weight >> _LEARNING_SHIFT)
        is_stale = (entry & (_WEIGHT_ONE - 1)) <= _WEIGHT_FLOOR
        self.entries[self.contexts] = entry + is_stale * (new_entry - entry)


class _MixtureModel:
    """The adaptive model for one block. Symbols index its distinct ids, and frequencies sum to 2^`total_bits`."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self.count_bits = max(_MIN_COUNT_BITS, n_symbols.bit_length() + 1)
        self.total_bits = self.count_bits + _WEIGHT_BITS
        self.counts = np.zeros(n_symbols, np.int64)
        self.uncounted = [np.arange(n_symbols)]
        self.n_steps = 0
        self.one = _ContextTable(n_symbols)
        self.two = _ContextTable(_PAIR_SLOTS)
        self.last = self.before_last = np.zeros(n_lanes, np.int64)

    def predict(self) -> None:
        """Compute each lane's mixing weights: order 2 first, order 1 as a share of the remainder, order 0 the rest."""
        if self.n_steps.bit_count() <= 1:
            self._recount()
        self.one.look_up(self.last)
        self.two.look_up(
            (self.before_last * _PAIR_MULTIPLIER + self.last) & (_PAIR_SLOTS - 1)
        )
        remaining_weight = _WEIGHT_ONE - self.two.weight
        order1_weight = remaining_weight * self.one.weight >> _WEIGHT_BITS
        self.weight_zero = remaining_weight - order1_weight
        self.mass_one, self.mass_two = (
            order1_weight << self.count_bits,
            self.two.weight << self.count_bits,
        )

    def symbols_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies to symbols by subtracting the order-1 and order-2 mass and indexing order 0."""
        order1_is_lower = self.one.guess < self.two.guess
        order1_start = (
            self.weight_zero * self.below.take(self.one.guess)
            + self.mass_two * ~order1_is_lower
        )
        order2_start = (
            self.weight_zero * self.below.take(self.two.guess)
            + self.mass_one * order1_is_lower
        )
        context_mass = np.minimum(
            np.maximum(cum_freq, order1_start) - order1_start, self.mass_one
        )
        context_mass += np.minimum(
            np.maximum(cum_freq, order2_start) - order2_start, self.mass_two
        )
        return self.by_frequency.take((cum_freq - context_mass) // self.weight_zero)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's cumulative frequency and frequency from before the update."""
        self.before_last, self.last = self.last, symbols.astype(np.int64)
        cum_freq = self.weight_zero * self.below.take(self.last)
        freq = self.weight_zero * self.own.take(self.last)
        cum_freq += self.mass_one * (self.one.guess < symbols) + self.mass_two * (
            self.two.guess < symbols
        )
        o1_freq = self.mass_one * (self.one.guess == symbols)
        o2_freq = self.mass_two * (self.two.guess == symbols)
        freq += o1_freq + o2_freq

        reward_rate = _REWARD / freq.astype(np.float32)
        new_entry = symbols << _WEIGHT_BITS | _INITIAL_PREDICTION_WEIGHT
        for table, contribution in ((self.one, o1_freq), (self.two, o2_freq)):
            table.learn(
                (contribution.astype(np.float32) * reward_rate).astype(np.int32),
                new_entry,
            )
        self.uncounted.append(self.last)
        self.n_steps += 1
        return cum_freq, freq

    def _recount(self) -> None:
        """Rebuild the order-0 tables. Rebuilding only when the step count doubles allows constant-time lookups."""
        self.counts += np.bincount(
            np.concatenate(self.uncounted), minlength=len(self.counts)
        )
        self.uncounted = []
        self.own = (
            1
            + self.counts
            * ((1 << self.count_bits) - len(self.counts))
            // self.counts.sum()
        ).astype(np.int32)
        self.below = np.cumsum(self.own, dtype=np.int32) - self.own
        self.by_frequency = np.repeat(
            np.arange(len(self.own), dtype=np.int32), self.own
        )


def encode_block(ids: np.ndarray, ids_per_lane: int = 250) -> bytes:
    """Encode a non-empty array of ids. A few thousand lanes give good throughput, and each adds about five bytes."""
    ids = np.ascontiguousarray(ids, "<u4")
    is_used = np.bincount(ids).astype(bool)
    alphabet = np.flatnonzero(is_used)
    if len(alphabet) > MAX_DISTINCT_IDS:
        raise ValueError(f"a block holds at most {MAX_DISTINCT_IDS} distinct ids")
    ids_per_lane = min(ids_per_lane, len(ids))
    symbols = np.zeros(len(ids) + -len(ids) % ids_per_lane, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]

    lanes = symbols.reshape(-1, ids_per_lane)
    n_digits, digits = _encode(_MixtureModel(len(alphabet), len(lanes)), lanes)
    tables = zlib.compress(
        np.concatenate([n_digits, np.diff(alphabet, prepend=0)]).astype("<u4"), 1
    )
    return (
        _HEADER.pack(len(ids), ids_per_lane, len(tables), zlib.crc32(ids))
        + tables
        + digits.tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's ids and validate them against its checksum."""
    try:
        n_ids, ids_per_lane, tables_size, checksum = _HEADER.unpack_from(block)
        tables = np.frombuffer(
            zlib.decompress(block[_HEADER.size : _HEADER.size + tables_size]), "<u4"
        )
        n_digits, deltas = np.split(tables, [-(-n_ids // ids_per_lane)])
        digits = np.frombuffer(block, "<u4", offset=_HEADER.size + tables_size)
        decoded = _decode(
            _MixtureModel(len(deltas), len(n_digits)),
            digits,
            n_digits,
            deltas.cumsum(dtype="<u4"),
            ids_per_lane,
        )
    except (ArithmeticError, IndexError, ValueError, struct.error, zlib.error) as error:
        raise CorruptBlockError(f"a block cannot be decoded: {error}") from error
    ids = decoded.T.ravel()[:n_ids]
    if (len(ids), zlib.crc32(ids)) != (n_ids, checksum):
        raise CorruptBlockError("a block does not match its checksum")
    return ids


def _encode(model: _MixtureModel, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Each step emits at most one digit per lane, and flushing the final interval takes one more.
    n_lanes = len(symbols)
    max_digits = symbols.shape[1] + 1
    digits = np.empty(n_lanes * max_digits, "<u4")
    starts = np.arange(n_lanes) * max_digits
    low, width, ends = (
        np.zeros(n_lanes, np.int64),
        np.full(n_lanes, _FULL_RANGE),
        starts.copy(),
    )

    def emit_digit(lanes: np.ndarray) -> None:
        lows, positions = low[lanes], ends[lanes]
        digits[positions] = lows >> _RANGE_FLOOR_BITS
        ends[lanes] = positions + 1
        low[lanes] = (lows << _DIGIT_BITS) & (_FULL_RANGE - 1)
        width[lanes] <<= _DIGIT_BITS
        carry_positions = positions[lows >= _FULL_RANGE] - 1
        while len(carry_positions):
            digits[carry_positions] += 1
            carry_positions = carry_positions[digits[carry_positions] == 0] - 1

    for step_symbols in np.ascontiguousarray(symbols.T):
        model.predict()
        cum_freq, freq = model.advance(step_symbols)
        width >>= model.total_bits
        low += width * cum_freq
        width *= freq
        emit_digit((width < 1 << _RANGE_FLOOR_BITS).nonzero()[0])
    low += (1 << _RANGE_FLOOR_BITS) - 1
    emit_digit(np.arange(n_lanes))
    return (
        ends - starts,
        digits.reshape(n_lanes, max_digits)[
            np.arange(max_digits) < (ends - starts)[:, None]
        ],
    )


def _decode(
    model: _MixtureModel,
    digits: np.ndarray,
    n_digits: np.ndarray,
    alphabet: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    ends = np.cumsum(n_digits, dtype=np.int64)
    digits = np.insert(digits, ends, 0)
    cursors = ends - n_digits + np.arange(len(ends))
    # The coder's window is not digit-aligned, so each refill spans two digits.
    refills = digits[:-1] << _RANGE_FLOOR_BITS | digits[1:] >> (
        _DIGIT_BITS - _RANGE_FLOOR_BITS
    )
    offset = digits[cursors].astype(np.int64) << _RANGE_FLOOR_BITS | refills[cursors]
    width = np.full(len(ends), _FULL_RANGE)

    decoded = np.empty((n_steps, len(ends)), alphabet.dtype)
    for step_ids in decoded:
        model.predict()
        width >>= model.total_bits
        cum_freq, freq = model.advance(
            model.symbols_at((offset // width).astype(np.int32))
        )
        step_ids[:] = alphabet.take(model.last)
        offset -= width * cum_freq
        width *= freq
        lanes = (width < 1 << _RANGE_FLOOR_BITS).nonzero()[0]
        cursors[lanes] = positions = cursors[lanes] + 1
        offset[lanes] = offset[lanes] << _DIGIT_BITS | refills[positions]
        width[lanes] <<= _DIGIT_BITS
    return decoded
