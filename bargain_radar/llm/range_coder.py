"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and has its own checksum, so blocks decode independently and
corruption is limited to one block. Coding a block is sequential, so the coder vectorizes across
blocks, with one array lane per block. All arithmetic is exact, so output is identical on every
machine.

Block layout (little-endian):

    u32  CRC-32 of the ids as u32       u16  number of ids       u16  number of distinct ids
    u8   per distinct id, ascending, the gap from the previous id; 255 marks a wide gap
    u32  per wide gap, its size
    u32  the digits of the arithmetic code, most significant first
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from bargain_radar.llm.arrays import lengths_to_offsets, concat_ranges
from bargain_radar.llm.tokens import ID_TYPE

BLOCK_TOKENS = 4096

_HEADER = struct.Struct("<IHH")
_WIDE_GAP_MARKER = 255

# Interval bounds are integers below 2 ** 53. Doubles represent them exactly and divide much faster.
_DIGIT_BITS = 32
_LOW_BITS = 20
_DIGIT_BASE = np.array(2.0**_DIGIT_BITS)
_MIN_RANGE = np.array(2.0**_LOW_BITS)

# Cap the weights so that the total frequency fits in the model's 16-bit arrays.
_MAX_WEIGHT = 12_000

_PAIR_SLOTS = 1024
_CONFIDENCE_LEVELS = 4
_NUM_CONTEXTS = _CONFIDENCE_LEVELS**2
_NUM_OUTCOMES = 4
_REFRESH_STEPS = (32, 128, 384, 1024, 2048)

# NumPy would convert Python scalars on every step, which costs as much as the operation itself.
_ONE, _TWO, _THREE, _SIGN, _PAIR_MULTIPLIER, _PAIR_MASK = (
    np.array(value, np.int16) for value in (1, 2, 3, 15, 633, _PAIR_SLOTS - 1)
)


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, has an invalid header, or fails its checksum."""


class _MixtureModel:
    """Models each lane's next-symbol distribution as a weighted sum of three predictors.

    Order 0 uses the symbol counts so far. Orders 1 and 2 each predict the symbol that last followed
    the same one or two symbols, with a confidence level that rises on consecutive hits. Their
    weights are learned from the hit rates for each pair of confidence levels. Predictions update
    after every symbol; counts and weights are refreshed at increasing intervals.

    A symbol is the rank of an id within its block. Two-row arrays hold orders 1 and 2. For cache
    locality, a single table interleaves each symbol's cumulative count with its predicted
    successor, followed by the predictions for hashed symbol pairs.
    """

    def __init__(self, alphabet_sizes: np.ndarray) -> None:
        lanes = np.arange(len(alphabet_sizes))
        self._entries = alphabet_sizes + 1
        offsets = lengths_to_offsets(self._entries)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._first_situation = lanes * _NUM_CONTEXTS
        self._counts = np.ones(offsets[-1], np.int16)
        self._counts[self._last] = 0
        self._outcomes = np.zeros(len(lanes) * _NUM_CONTEXTS * _NUM_OUTCOMES, np.int64)
        self._table = np.zeros(2 * offsets[-1] + len(lanes) * _PAIR_SLOTS + 1, np.int16)
        self._bets, self._next_symbol = self._table[1:], self._table[2:]
        self._bases = np.array((2 * self._first, 2 * offsets[-1] + lanes * _PAIR_SLOTS))
        self._contexts = self._bases
        self._local_contexts = np.zeros((2, len(lanes)), np.int16)
        self._previous = np.zeros(len(lanes), np.int16)
        self._uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self._seen = 0
        self._refresh()

    def _refresh(self) -> None:
        if self._uncounted:
            symbols, outcomes = np.array(self._uncounted).transpose(1, 2, 0).copy()
            np.add.at(
                self._counts, (symbols + self._first[:, None]).ravel(), np.int16(1)
            )
            outcome_offsets = self._first_situation[:, None] * _NUM_OUTCOMES
            np.add.at(self._outcomes, (outcomes + outcome_offsets).ravel(), 1)
        self._uncounted = []
        cum_counts = np.cumsum(self._counts, dtype=np.int16) - self._counts
        cum_counts -= np.repeat(cum_counts[self._first], self._entries)
        self._table[: 2 * len(cum_counts) : 2] = cum_counts
        self._mass = cum_counts[self._last]
        self._symbol_at: np.ndarray | None = None

        misses, only1, only2, both = self._outcomes.reshape(
            -1, _NUM_CONTEXTS, _NUM_OUTCOMES
        ).T
        confidence2, confidence1 = np.divmod(
            np.arange(_NUM_CONTEXTS)[:, None], _CONFIDENCE_LEVELS
        )
        hit_scores = np.array(
            (2 * only1 + both + confidence1, 2 * only2 + both + confidence2)
        )
        weights = np.minimum(hit_scores * self._mass // (2 * misses + 8), _MAX_WEIGHT)
        self._weights_by_situation = (
            weights.transpose(0, 2, 1).reshape(2, -1).astype(np.int16)
        )

    def predict(self) -> np.ndarray:
        """Look up the order-1 and order-2 predictions and return the total symbol frequency."""
        predictions = self._bets.take(self._contexts)
        self._guesses, self._trust = predictions >> _TWO, predictions & _THREE
        self._situation = (self._trust[1] << _TWO) + self._trust[0]
        self._weights = self._weights_by_situation.take(
            self._first_situation + self._situation, 1
        )
        return self._mass + self._weights[0] + self._weights[1]

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains `target`."""
        if self._symbol_at is None:
            symbols = concat_ranges(np.zeros_like(self._entries), self._entries).astype(
                np.int16
            )
            self._symbol_at = symbols.repeat(self._counts)
            self._first_point = lengths_to_offsets(self._mass)[:-1]
        predicted, weights = self._guesses, self._weights
        excess = target - self._table.take(
            self._bases[0] + (predicted + predicted).astype(np.intp)
        )
        is_swapped = (predicted[1] - predicted[0]) >> _SIGN
        excess[0] -= weights[1] & is_swapped
        excess[1] -= weights[0] & ~is_swapped
        consumed = np.minimum(excess & ~(excess >> _SIGN), weights)
        return self._symbol_at.take(
            self._first_point + (target - consumed[0] - consumed[1])
        )

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the symbol's frequency interval, and update the model."""
        error = self._guesses - symbol
        is_lower = error >> _SIGN
        is_hit = (np.abs(error) - _ONE) >> _SIGN
        retained_confidence = np.minimum(self._trust, is_hit & _TWO)
        self._bets[self._contexts] = retained_confidence + ((symbol << _TWO) + _ONE)

        np.add(symbol, symbol, out=self._local_contexts[0])
        pair_hash = self._previous * _PAIR_MULTIPLIER + symbol
        np.bitwise_and(pair_hash, _PAIR_MASK, out=self._local_contexts[1])
        self._contexts, self._previous = self._bases + self._local_contexts, symbol
        symbol_index = self._contexts[0]
        cum_low = self._table.take(symbol_index)
        cum_high = self._next_symbol.take(symbol_index)
        lower_weights = self._weights & is_lower
        hit_weights = self._weights & is_hit

        self._seen += 1
        if self._seen <= _REFRESH_STEPS[-1]:
            outcome = (self._situation << _TWO) + (is_hit[1] & _TWO) - is_hit[0]
            self._uncounted.append((symbol, outcome))
            if self._seen in _REFRESH_STEPS:
                self._refresh()
        return (
            cum_low + lower_weights[0] + lower_weights[1],
            cum_high - cum_low + hit_weights[0] + hit_weights[1],
        )


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Split token ids into blocks of `BLOCK_TOKENS` and compress each block."""
    if not len(ids):
        return []
    blocks = np.split(
        ids.astype(ID_TYPE, copy=False), range(BLOCK_TOKENS, len(ids), BLOCK_TOKENS)
    )
    symbols = np.zeros((len(blocks), len(blocks[0])), np.int16)
    id_to_symbol = np.empty(int(ids.max()) + 1, np.int16)
    headers = []
    alphabet_sizes = []
    ranks = np.arange(BLOCK_TOKENS, dtype=np.int16)
    for row, block in zip(symbols, blocks):
        indices = block.astype(np.intp)
        positions = ranks[: len(block)]
        id_to_symbol[indices] = positions
        alphabet = np.sort(block.compress(id_to_symbol.take(indices) == positions))
        id_to_symbol[alphabet] = ranks[: len(alphabet)]
        row[: len(block)] = id_to_symbol.take(indices)
        headers.append(
            _HEADER.pack(zlib.crc32(block), len(block), len(alphabet))
            + _delta_encode_alphabet(alphabet)
        )
        alphabet_sizes.append(len(alphabet))
    codes = _encode(
        _transpose_blocked(symbols), _MixtureModel(np.array(alphabet_sizes))
    )
    return [header + code.tobytes() for header, code in zip(headers, codes)]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raises `CorruptBlockError` if any is corrupt."""
    if not blocks:
        return np.empty(0, ID_TYPE)
    checksums, counts, alphabets, codes = zip(*map(_parse_block, blocks))
    alphabet_sizes = np.array([len(alphabet) for alphabet in alphabets])
    symbols = _transpose_blocked(
        _decode(codes, max(counts), _MixtureModel(alphabet_sizes))
    )
    offsets = lengths_to_offsets(counts)
    ids = np.empty(offsets[-1], ID_TYPE)
    for lane, block in enumerate(np.split(ids, offsets[1:-1])):
        block[:] = alphabets[lane].take(symbols[lane, : len(block)])
        if zlib.crc32(block) != checksums[lane]:
            raise CorruptBlockError(f"block {lane} fails its checksum")
    return ids


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, copying rows in chunks for cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        result[:, start : start + 64] = matrix[start : start + 64].T
    return result


def _encode(steps: np.ndarray, model: _MixtureModel) -> list[np.ndarray]:
    """Range-encode each lane's symbols and return the digits of a value in its final interval."""
    num_lanes = steps.shape[1]
    max_digits = len(steps) // 2 + 2
    low = np.zeros(num_lanes)
    width = np.full(num_lanes, _MIN_RANGE * _DIGIT_BASE)
    digits = np.zeros(max_digits * num_lanes)
    cursor = np.arange(num_lanes)
    for symbol in steps:
        width = np.floor(width / model.predict())
        start, size = model.learn(symbol)
        low += width * start
        width *= size
        renorm_lanes = (width < _MIN_RANGE).nonzero()[0]
        scaled = low[renorm_lanes] / _MIN_RANGE
        write_pos = cursor[renorm_lanes]
        digits[write_pos] = emitted = np.floor(scaled)
        cursor[renorm_lanes] = write_pos + num_lanes
        low[renorm_lanes] = (scaled - emitted) * _MIN_RANGE * _DIGIT_BASE
        width[renorm_lanes] *= _DIGIT_BASE
    digits[cursor] = np.ceil(low / _MIN_RANGE)

    lengths = cursor // num_lanes + 1
    lane_digits = _transpose_blocked(digits.reshape(-1, num_lanes)[: lengths.max()])
    code = lane_digits[np.arange(lengths.max()) < lengths[:, None]].astype(np.int64)
    while (carry := code >> _DIGIT_BITS).any():
        code &= (1 << _DIGIT_BITS) - 1
        code[:-1] += carry[1:]
    return np.split(code.astype("<u4"), lengths_to_offsets(lengths)[1:-1])


@np.errstate(over="ignore")
def _decode(
    codes: Sequence[np.ndarray], steps: int, model: _MixtureModel
) -> np.ndarray:
    lengths = np.array([len(code) for code in codes])
    offsets = lengths_to_offsets(lengths + 2)
    digits = np.zeros(offsets[-1] + 1, np.uint32)
    digits[concat_ranges(offsets[:-1] + 1, lengths)] = np.concatenate(codes)
    # The interval is less than two digits wide, so each refill spans two adjacent digits.
    refills = (digits[:-1] << _LOW_BITS) | (digits[1:] >> (_DIGIT_BITS - _LOW_BITS))
    cursor = offsets[:-1] + 2
    value = refills[cursor - 2].astype(float) * _DIGIT_BASE + refills[cursor - 1]
    width = np.full(len(codes), _MIN_RANGE * _DIGIT_BASE)
    symbols = np.empty((steps, len(codes)), np.int16)
    for symbol in symbols:
        total = model.predict()
        width = np.floor(width / total)
        # Only corrupt or exhausted codes fall outside the interval; clamp so they still decode.
        symbol[:] = model.symbol_at(
            np.minimum(value / width, total - _ONE).astype(np.int16)
        )
        start, size = model.learn(symbol)
        value -= width * start
        width *= size
        renorm_lanes = (width < _MIN_RANGE).nonzero()[0]
        read_pos = cursor[renorm_lanes]
        value[renorm_lanes] = value[renorm_lanes] * _DIGIT_BASE + refills.take(
            read_pos, mode="clip"
        )
        cursor[renorm_lanes] = read_pos + 1
        width[renorm_lanes] *= _DIGIT_BASE
    return symbols


def _delta_encode_alphabet(alphabet: np.ndarray) -> bytes:
    gaps = alphabet.copy()
    gaps[1:] -= alphabet[:-1]
    byte_gaps = np.minimum(gaps, _WIDE_GAP_MARKER).astype(np.uint8)
    return byte_gaps.tobytes() + gaps[byte_gaps == _WIDE_GAP_MARKER].tobytes()


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Parse a block into its checksum, id count, alphabet of distinct ids, and code digits."""
    try:
        checksum, count, alphabet_size = _HEADER.unpack_from(block)
        gaps = np.frombuffer(block, np.uint8, alphabet_size, _HEADER.size).astype(
            ID_TYPE
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + alphabet_size)
        wide_indices = (gaps == _WIDE_GAP_MARKER).nonzero()[0]
        gaps[wide_indices] = words[: len(wide_indices)]
    except (struct.error, ValueError) as error:
        raise CorruptBlockError("a block is cut short") from error
    if not 0 < alphabet_size <= count <= BLOCK_TOKENS:
        raise CorruptBlockError("a block has an impossible header")
    return checksum, count, np.cumsum(gaps, dtype=ID_TYPE), words[len(wide_indices) :]
