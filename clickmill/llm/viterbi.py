"""Batched Viterbi decoding of word labels with a constant penalty for switching labels.

The words of all texts are split into equal-length lanes that are processed in lockstep. Each lane starts from a
speculative state and is recomputed if the previous lane ends in a different one (Maleki, Musuvathi and Mytkowicz,
2014). Once a label trails the best by a full penalty, its score no longer depends on its history, so two passes
usually suffice. Integer scores make the result exact.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_LANE_WORDS = 128

# Number of speculative passes, in which all lanes with a changed start state are computed in parallel.
_GUESSED_RUNS = 3


class Spans(NamedTuple):
    """Ordered runs of words with the same label. They cover every word and never cross a text boundary."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    labels: np.ndarray


def decode_spans(
    pieces: Iterable[np.ndarray], offsets: np.ndarray, penalty: int
) -> Spans:
    """Label each text's words to maximize the sum of ``scores[word, label]`` minus ``penalty`` per label switch.

    ``pieces`` yields the scores in chunks of consecutive words. Chunks may split a text, and only one is held in
    memory at a time. Ties are broken by the lower final label, then by the longer last span.
    """
    text_ids = np.flatnonzero(np.diff(offsets))
    if not len(text_ids):
        return Spans(*[text_ids] * 4)
    is_text_start = np.zeros(offsets[-1], bool)
    is_text_start[offsets[text_ids]] = True
    labels, span_starts = map(
        np.concatenate, zip(*_forward_pass(pieces, is_text_start, penalty))
    )
    span_ends = _backtrack(offsets[text_ids + 1] - 1, span_starts - 1)
    return Spans(
        np.searchsorted(offsets, span_ends, "right") - 1,
        span_starts[span_ends],
        span_ends,
        labels[span_ends],
    )


def _forward_pass(
    pieces: Iterable[np.ndarray], is_text_start: np.ndarray, penalty: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the label and start index of the last span on the best path to each word."""
    offset, prev_lags, prev_starts = 0, 0, 0
    for chunk in pieces:
        positions = np.arange(offset, offset + len(chunk), dtype=np.int32)
        # Carry state across chunks by prepending the previous word as a text start, with its lags as scores.
        scores = np.pad(chunk, ((1, 0), (0, 0)))
        is_first = np.append(True, is_text_start[positions])
        scores[0] = prev_lags
        floors = np.where(is_first, 0, -penalty).astype(scores.dtype)

        # In a run of words with all-zero scores, only the first can change the lags.
        has_score = scores.any(axis=1)
        is_needed = has_score | np.roll(has_score, 1) | is_first
        lags = _lags(scores.compress(is_needed, axis=0), floors[is_needed]).take(
            np.cumsum(is_needed) - 1, axis=0
        )

        is_span_start = lags[:-1] < -penalty
        is_span_start[is_first[1:]] = True
        span_starts = np.maximum.accumulate(
            np.where(is_span_start, positions[:, None], prev_starts), axis=0
        )
        labels = lags[1:].argmax(axis=1)
        yield labels, span_starts[positions - offset, labels]
        offset = offset + len(chunk)
        prev_lags = lags[-1]
        prev_starts = span_starts[-1]


def _backtrack(ends: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
    """Return the sorted positions visited by following ``backpointers`` from ``ends`` to -1, using pointer doubling."""
    jumps = np.append(backpointers, -1)
    is_visited = np.zeros(len(backpointers) + 1, bool)
    is_visited[ends] = is_visited[-1] = True
    while not is_visited[targets := jumps[is_visited]].all():
        is_visited[targets], jumps = True, jumps[jumps]
    return np.flatnonzero(is_visited[:-1])


def _lags(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return the lag of each word and label: its best path score minus the best score over all labels at that word."""
    padding = -len(scores) % _LANE_WORDS
    steps = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_WORDS, scores.shape[1])
        .transpose(1, 2, 0)
        .copy()
    )
    floors = np.pad(floors, (0, padding)).reshape(-1, _LANE_WORDS).T.copy()

    lags = np.empty_like(steps)
    start_lags = np.zeros_like(steps[0])
    lane_cnt = steps.shape[2]
    stale, pass_cnt = np.arange(lane_cnt), 0
    while len(stale):
        # If speculation keeps failing, a lane waits for its predecessor to avoid being recomputed on every pass.
        is_ready = (pass_cnt < _GUESSED_RUNS) | (np.diff(stale, prepend=-2) > 1)
        ready = stale[is_ready]
        if pass_cnt:
            start_lags[:, ready] = lags[-1][:, ready - 1]
        current = start_lags[:, ready]
        batch = steps.take(ready, axis=2)
        for step, floor in zip(batch, floors.take(ready, axis=1)):
            step += np.maximum(current, floor)
            step -= step.max(axis=0)
            current = step
        lags[:, :, ready] = batch
        successors = ready[ready + 1 < lane_cnt] + 1
        is_outdated = (start_lags[:, successors] != lags[-1][:, successors - 1]).any(
            axis=0
        )
        stale = np.union1d(stale[~is_ready], successors[is_outdated])
        pass_cnt = pass_cnt + 1
    return lags.transpose(2, 0, 1).reshape(-1, scores.shape[1])[: len(scores)]
