"""Viterbi decoding with a constant penalty for every label transition.

Sequences are split into blocks that are processed in parallel. Each block depends on the previous block's final
scores, so it is first run without them and then rerun with them until convergence. The effect of a block's initial
scores fades quickly, so two passes are usually enough, and the result is identical to a single sequential pass.
"""

from itertools import count

import numpy as np

from placecast.llm import ragged

_BLOCK_SIZE = 128
_PARALLEL_PASSES = 3


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span bounds and labels that maximise the total score minus ``penalty`` per label transition.

    ``scores`` holds integer values, with one row per step and one column per label. Spans never cross ``bounds``.
    Ties favour keeping the current label, then the lowest label.
    """
    n_steps = len(scores)
    gaps = _compute_score_gaps(scores, bounds, penalty)
    is_span_start = np.zeros(gaps.shape, bool)
    is_span_start[:, 1:] = gaps[:, :-1] < -penalty
    is_span_start[:, bounds[bounds < n_steps]] = True
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(n_steps, dtype=np.int32), axis=1
    )

    span_bounds, labels = [n_steps], []
    while span_bounds[-1]:
        last_step = span_bounds[-1] - 1
        labels.append(gaps[:, last_step].argmax())
        span_bounds.append(span_start[labels[-1], last_step])
    return np.array(span_bounds[::-1], np.int64), np.array(labels[::-1], np.int64)


def _compute_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to that step's maximum."""
    n_labels = scores.shape[1]
    lengths = np.diff(bounds)
    block_bounds = ragged.lengths_to_bounds(-(-lengths // _BLOCK_SIZE))
    sequence_ids = ragged.segment_ids(block_bounds)
    has_predecessor = np.diff(sequence_ids, prepend=-1) == 0

    padded_indices = ragged.concat_ranges(block_bounds[:-1] * _BLOCK_SIZE, lengths)
    padded = np.zeros((len(sequence_ids) * _BLOCK_SIZE, n_labels), scores.dtype)
    padded[padded_indices] = scores
    by_step = padded.reshape(-1, _BLOCK_SIZE, n_labels).transpose(1, 2, 0)

    gaps = np.empty(by_step.shape, scores.dtype)
    initial_scores = np.zeros(by_step.shape[1:], scores.dtype)
    stale = np.arange(len(sequence_ids))
    for n_passes in count(1):
        gaps[:, :, stale] = _forward_pass(
            by_step.take(stale, axis=2), initial_scores.take(stale, axis=1), penalty
        )
        propagated_scores = (
            np.roll(np.maximum(gaps[-1], -penalty), 1, axis=1) * has_predecessor
        )
        stale = np.flatnonzero((propagated_scores != initial_scores).any(axis=0))
        if not len(stale):
            return (
                gaps.transpose(1, 2, 0)
                .reshape(n_labels, -1)
                .take(padded_indices, axis=1)
            )
        if n_passes >= _PARALLEL_PASSES:
            # Unconverged sequences have long-range dependencies: process them block by block to keep the work linear.
            stale = stale[np.unique(sequence_ids[stale], return_index=True)[1]]
        initial_scores[:, stale] = propagated_scores[:, stale]


def _forward_pass(
    scores: np.ndarray, previous_scores: np.ndarray, penalty: int
) -> np.ndarray:
    """Convert the scores of a batch of blocks to score gaps, in place."""
    for step_scores in scores:
        step_scores += previous_scores
        step_scores -= step_scores.max(axis=0)
        previous_scores = np.maximum(step_scores, -penalty)
    return scores
