"""Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

BLOCK_SIZE = 128


def best_labels(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the labels that maximize the total score minus ``penalty`` per label change.

    ``scores`` is an integer array of shape (labels, items) holding concatenated sequences, each starting where
    ``is_sequence_start`` is true. Ties prefer the current label, then the lowest one.
    """
    path_scores = _forward_pass(scores, is_sequence_start, penalty)
    top_labels = path_scores.argmax(axis=0)
    # The best path to a label starts a new segment if that label previously trailed by more than the penalty.
    is_segment_start = np.ones(path_scores.shape, bool)
    is_segment_start[:, 1:] = (path_scores[:, :-1] < -penalty) | is_sequence_start[1:]
    backpointers = np.maximum.accumulate(
        is_segment_start * np.arange(len(is_sequence_start), dtype=np.int32), axis=1
    )

    segment_labels = np.full(len(is_sequence_start), -1)
    ends = np.flatnonzero(np.roll(is_sequence_start, -1))
    while len(ends):
        starts = backpointers[top_labels[ends], ends]
        segment_labels[starts] = top_labels[ends]
        ends = starts[~is_sequence_start[starts]] - 1
    starts = np.flatnonzero(segment_labels >= 0)
    return np.repeat(
        segment_labels[starts], np.diff(starts, append=len(is_sequence_start))
    )


def _forward_pass(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score ending at each label and item, relative to the best label at that item.

    All blocks are processed in parallel from an estimated initial state, and blocks whose estimate was wrong are
    recomputed. The penalty bounds the effect of earlier items, so two passes usually suffice (Maleki, Musuvathi
    and Mytkowicz, "Parallelizing dynamic programming through rank convergence", PPoPP 2014).
    """
    num_labels, num_items = scores.shape
    padding = -num_items % BLOCK_SIZE
    scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, BLOCK_SIZE)
        .transpose(2, 0, 1)
        .copy()
    )
    is_continuation = (
        np.pad(~is_sequence_start, (0, padding)).reshape(-1, BLOCK_SIZE).T.copy()
    )
    path_scores = np.empty_like(scores)
    initial_states = np.zeros_like(scores[0])
    stale_blocks = np.arange(scores.shape[2])
    while len(stale_blocks):
        state = initial_states.take(stale_blocks, axis=1)
        for step in range(BLOCK_SIZE):
            state = np.maximum(state, -penalty) * is_continuation[step].take(
                stale_blocks
            ) + scores[step].take(stale_blocks, axis=1)
            state -= state.max(axis=0)
            path_scores[step][:, stale_blocks] = state
        stale_blocks = 1 + np.flatnonzero(
            (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
