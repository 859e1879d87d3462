"""Apply byte pair encoding (BPE) merges to a batch of words within a single task.

Each word has a priority queue of its mergeable adjacent pairs, ordered by rank and then from left to right. The top
pair is merged and the two resulting pairs are enqueued, repeating until the queue is empty.
"""

from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from placeweave.llm.token_ids import build_binary_array

# Words with up to this many symbols store their queue as a matrix row. Longer words use a heap and take O(n log n).
LONGEST_ROW = 64
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeQueue:
    """Apply merges, lowest rank first. ``merges`` has one ``(left id, right id, merged id, rank)`` row per pair."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged, ranks = merges.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up an unknown pair returns index -1, which selects the appended sentinel rank.
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._by_pair = {
            (a, b): (rank, merged_id) for a, b, merged_id, rank in merges.tolist()
        }

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each word's packed token ids. ``offsets`` holds the word starts, followed by ``len(symbols)``."""
        result = np.full(len(symbols), -1, "<i4")
        lengths = np.diff(offsets)
        self._merge_in_rows(
            symbols, offsets, np.where(lengths <= LONGEST_ROW, lengths, 0), result
        )
        for word_idx in np.flatnonzero(lengths > LONGEST_ROW):
            result[offsets[word_idx] : offsets[word_idx + 1]] = self._merged_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]]
            )
        is_token = result >= 0
        return build_binary_array(
            4 * np.cumulative_sum(is_token, include_initial=True)[offsets],
            result[is_token],
        )

    def _merged_by_heap(self, word: np.ndarray) -> list[int]:
        """Merge one word using a heap. Each merge sets the left symbol to the merged id and the right symbol to -1."""
        symbols, heap = [-1, *word.tolist(), -1], []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_pair(pos: int) -> None:
            pair = symbols[pos], symbols[next_pos[pos]]
            if rule := self._by_pair.get(pair):
                heappush(heap, (rule[0], pos, pair, rule[1]))

        for pos in range(1, len(word)):
            push_pair(pos)
        while heap:
            _, pos, pair, merged_id = heappop(heap)
            if pair == (symbols[pos], symbols[right := next_pos[pos]]):
                (
                    symbols[pos],
                    symbols[right],
                    next_pos[pos],
                    prev_pos[next_pos[right]],
                ) = (merged_id, -1, next_pos[right], pos)
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[1:-1]

    def _merge_in_rows(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Merge equal-length words as a matrix, filling ``result``. Each merge moves a word to the next narrower one."""
        word_indices, rows, ranks = np.empty(0, int), *np.empty(
            (2, 0, lengths.max(initial=0)), np.int32
        )
        for width in range(rows.shape[1], 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            new_rows = symbols[offsets[new_indices, None] + columns]
            new_ranks = np.full(new_rows.shape, _NO_MERGE_RANK, np.int32)
            new_ranks[:, :-1] = self._ranks[
                self._find(new_rows[:, :-1], new_rows[:, 1:])
            ]
            word_indices, rows, ranks = map(
                np.concatenate,
                ([word_indices, new_indices], [rows, new_rows], [ranks, new_ranks]),
            )

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(word_indices)), pos] == _NO_MERGE_RANK
            result[offsets[word_indices[done], None] + columns] = rows[done]
            if width == 1:
                return
            active, pos = np.flatnonzero(~done), pos[~done]
            merged_ids = self._merged[
                self._find(rows[active, pos], rows[active, pos + 1])
            ]
            keep_mask = np.repeat(~done, width).reshape(-1, width)
            keep_mask[active, pos + 1] = False
            word_indices = word_indices[active]
            rows = rows[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            active = np.arange(len(word_indices))
            next_pos = (pos + 1) % (width - 1)
            rows[active, pos] = merged_ids
            ranks[active, pos] = np.where(
                next_pos > 0,
                self._ranks[self._find(merged_ids, rows[active, next_pos])],
                _NO_MERGE_RANK,
            )
            ranks[active, pos - 1] = np.where(
                pos > 0,
                self._ranks[self._find(rows[active, pos - 1], merged_ids)],
                _NO_MERGE_RANK,
            )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(pair_keys.ravel()).reshape(pair_keys.shape)
