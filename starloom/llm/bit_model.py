"""Numerical routines for logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

An event is a target byte plus the preceding bytes available to the model, packed into 64 bits with the
most recent byte least significant. Array axes are (predictor, bit position within the byte, event).
"""

from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.batches import lengths_to_offsets

# Predictor contexts are the previous one to four bytes, plus up to the last seven bytes of the current word.
ORDERS = (1, 2, 3, 4)
NUM_PREDICTORS = len(ORDERS) + 1
HISTORY_BYTES = 7

_SPACE, _END = b" \n"
# Masks over an event's eight bytes, indexed by history length.
_EVENT_MASKS = np.array(
    [256 ** (history_length + 1) - 1 for history_length in range(HISTORY_BYTES + 1)],
    np.uint64,
)
_PRIOR_COUNT = np.float32(0.1)
# The gate is selected by bucketing the counts of the three longest contexts at these thresholds.
_CONFIDENCE_THRESHOLDS = np.array([0.5, 2.5, 8.5, 40.5, 400.5], np.float32)
_GATING_PREDICTORS = 3
_NUM_GATES = (len(_CONFIDENCE_THRESHOLDS) + 1) ** _GATING_PREDICTORS
# The refiner corrects the mixed log-odds given the byte's bit prefix, interpolating between integer knots.
_MAX_LOG_ODDS = 14
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_REFINER_TABLE_SIZE = 256 * _NUM_KNOTS
# Strength of the prior on the initial weights, in units of curvature accumulated from observed bits.
_PRIOR_PRECISION = 20.0


def extract_events(stream: np.ndarray) -> np.ndarray:
    """Return an event for each byte after the first ``HISTORY_BYTES``. History never crosses a text boundary."""
    num_events = len(stream) - HISTORY_BYTES
    history_lengths = np.zeros(num_events, np.uint8)
    in_text = np.ones(num_events, bool)
    in_word = np.ones(num_events, bool)
    for lag in range(1, HISTORY_BYTES + 1):
        lagged_bytes = stream[HISTORY_BYTES - lag : -lag]
        in_text &= lagged_bytes != _END
        in_word &= in_text & (lagged_bytes != _SPACE)
        history_lengths += (in_text if lag <= ORDERS[-1] else in_word).view(np.uint8)
    events = _EVENT_MASKS.take(history_lengths)
    events &= sliding_window_view(stream, 8).view(">u8")[:, 0]
    return events


def unpack_event_bits(events: np.ndarray) -> np.ndarray:
    """Return the bits of each event's target byte, most significant first."""
    return np.unpackbits(events.astype(np.uint8)[None], axis=0)


def compute_context_keys(events: np.ndarray) -> np.ndarray:
    """Return a unique key for each predictor's context by packing the context bytes with the predictor index."""
    history = events >> 8
    history_bytes = history.astype("<u8").view(np.uint8).reshape(-1, 8)
    word_context = (
        (history_bytes * np.logical_and.accumulate(history_bytes != _SPACE, axis=1))
        .view("<u8")
        .ravel()
    )
    contexts = np.stack(
        [*(history & (256**order - 1) for order in ORDERS), word_context]
    )
    return (contexts << 8 | np.arange(NUM_PREDICTORS, dtype=np.uint64)[:, None]).view(
        np.int64
    )


def bit_counts(
    query_keys: np.ndarray, observed_keys: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """For each bit of each queried byte, count the zeros and ones observed with the same context and bit prefix.

    Both key arrays are packed as ``context_index << 8 | byte``. ``observed_keys`` must be sorted.
    """
    cumulative_counts = lengths_to_offsets(occurrences)
    low, high = (
        cumulative_counts[np.searchsorted(observed_keys, (query_keys >> 8) + step << 8)]
        for step in (0, 1)
    )
    counts = np.empty((len(query_keys), 8, 2), np.float32)
    for bit_index, shift in enumerate(range(7, -1, -1)):
        middle = cumulative_counts[
            np.searchsorted(observed_keys, (query_keys >> shift | 1) << shift)
        ]
        counts[:, bit_index, 0], counts[:, bit_index, 1] = middle - low, high - middle
        is_one = query_keys >> shift & 1
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return counts


class Mixer:
    """A gated linear mixer of the predictors' log-odds, refined by an adaptive probability map.

    Both stages are trained with online Newton steps, so no learning rate is needed. The accumulated
    curvature also serves as each mixer's precision weight when several are merged.
    """

    STATE_SIZE = (
        _NUM_GATES * NUM_PREDICTORS * (NUM_PREDICTORS + 1) + 2 * _REFINER_TABLE_SIZE
    )

    def __init__(self) -> None:
        self._weights = np.full((_NUM_GATES, NUM_PREDICTORS), 1 / NUM_PREDICTORS)
        self._precision = np.tile(
            np.eye(NUM_PREDICTORS) * _PRIOR_PRECISION, (_NUM_GATES, 1, 1)
        )
        self._corrections = np.zeros(_REFINER_TABLE_SIZE)
        self._correction_precision = np.full(_REFINER_TABLE_SIZE, _PRIOR_PRECISION)

    def state(self) -> np.ndarray:
        """Return the learned parameters as a flat vector that can be merged with others by addition."""
        weighted = (
            self._precision @ self._weights[..., None],
            self._correction_precision * self._corrections,
        )
        return np.concatenate(
            [
                part.ravel()
                for part in (*weighted, self._precision, self._correction_precision)
            ]
        )

    @classmethod
    def from_state(cls, state: np.ndarray) -> Self:
        """Build a mixer from the sum of any number of state vectors."""
        mixer = cls()
        sizes = [mixer._weights.size, _REFINER_TABLE_SIZE, mixer._precision.size]
        weights, corrections, precision, correction_precision = np.split(
            state + mixer.state(), np.cumsum(sizes)
        )
        mixer._precision, mixer._correction_precision = (
            precision.reshape(mixer._precision.shape),
            correction_precision,
        )
        mixer._weights = np.linalg.solve(
            mixer._precision, weights.reshape(_NUM_GATES, NUM_PREDICTORS, 1)
        )[..., 0]
        mixer._corrections = corrections / correction_precision
        return mixer

    def cost(self, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each event's coding cost in bits, given the ``counts`` of zeros and ones in its contexts."""
        mixed = self._mix(*_compute_mixer_inputs(counts))
        refined = self._refine(mixed, *_locate_knots(events, mixed))
        error_log_odds = np.where(unpack_event_bits(events), -refined, refined)
        return np.log1p(np.exp(error_log_odds)).sum(axis=0) / np.log(2)

    def learn(
        self, events: np.ndarray, counts: np.ndarray, occurrences: np.ndarray
    ) -> None:
        """Run one training step, using leave-one-out counts so each event is treated as a new observation."""
        bits = unpack_event_bits(events)
        inputs, gates = _compute_mixer_inputs(
            np.maximum(counts - np.stack([1 - bits, bits], axis=-1), 0)
        )
        mixed = self._mix(inputs, gates)
        lower_knots, upper_weight = _locate_knots(events, mixed)

        gradient, curvature = _loss_derivatives(
            self._refine(mixed, lower_knots, upper_weight), bits, occurrences
        )
        nearest_knots = (lower_knots + (upper_weight > 0.5)).ravel()
        self._correction_precision += np.bincount(
            nearest_knots, curvature, _REFINER_TABLE_SIZE
        )
        self._corrections -= np.clip(
            np.bincount(nearest_knots, gradient, _REFINER_TABLE_SIZE)
            / self._correction_precision,
            -1,
            1,
        )

        gradient, curvature = _loss_derivatives(mixed, bits, occurrences)
        gate_order = np.argsort(gates, axis=None, kind="stable")
        indices_by_gate = np.split(
            gate_order, np.cumsum(np.bincount(gates.ravel()))[:-1]
        )
        for gate, indices in enumerate(indices_by_gate):
            if len(indices):
                gate_inputs = inputs.reshape(NUM_PREDICTORS, -1)[:, indices]
                self._precision[gate] += (
                    gate_inputs * curvature[indices]
                ) @ gate_inputs.T
                step = np.linalg.solve(
                    self._precision[gate], gate_inputs @ gradient[indices]
                )
                self._weights[gate] -= step / max(1.0, 2 * np.abs(step).sum())

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights = self._weights.T.astype(np.float32).take(gates, axis=1)
        return np.clip((weights * inputs).sum(axis=0), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _refine(
        self, mixed: np.ndarray, lower_knots: np.ndarray, upper_weight: np.ndarray
    ) -> np.ndarray:
        return (
            mixed
            + (1 - upper_weight) * self._corrections[lower_knots]
            + upper_weight * self._corrections[lower_knots + 1]
        )


def _compute_mixer_inputs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log-odds of a 1 bit, and the gate index selected by the context counts."""
    zeros, ones = counts[..., 0], counts[..., 1]
    gates = np.zeros(zeros.shape[1:], np.uint8)
    for totals in zeros[-_GATING_PREDICTORS:] + ones[-_GATING_PREDICTORS:]:
        gates *= len(_CONFIDENCE_THRESHOLDS) + 1
        for threshold in _CONFIDENCE_THRESHOLDS:
            gates += totals > threshold
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), gates


def _locate_knots(
    events: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower knot's table index and the upper knot's interpolation weight for each mixed log-odds value."""
    bit_prefixes = (events.astype(np.uint8) + np.int32(256)) >> np.arange(
        8, 0, -1, dtype=np.int32
    )[:, None]
    floored = np.floor(mixed)
    return (
        bit_prefixes * _NUM_KNOTS + floored.astype(np.int32) + _MAX_LOG_ODDS,
        mixed - floored,
    )


def _loss_derivatives(
    log_odds: np.ndarray, bits: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the log loss with respect to the log-odds."""
    probability = 1 / (1 + np.exp(-log_odds, dtype=np.float64))
    return (occurrences * (probability - bits)).ravel(), (
        occurrences * probability * (1 - probability)
    ).ravel()
