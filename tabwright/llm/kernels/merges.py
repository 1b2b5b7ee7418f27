"""Vectorized byte-pair encoding (BPE) using greedy tokenization followed by verification.

A token sequence is the BPE encoding of its bytes if and only if each token encodes to itself and each adjacent pair
encodes to that pair. A cheap greedy tokenization can therefore be validated pairwise, and only the words that fail
need the full merge algorithm.

Words are passed as a flat array of *symbols*: the byte value, plus 256 for the last byte of a word.
"""

import numpy as np
import pandas as pd

from tabwright.llm.kernels.arrays import lengths_to_offsets, owners, ranges, run_starts

NUM_SYMBOLS = 512
_NO_MERGE_RANK = np.iinfo(np.int32).max
_STALE = -1


class MergeTable:
    """Array-backed merge rules for a BPE vocabulary.

    ``alphabet`` maps each symbol to its token, and ``merges`` holds (left, right, result) rows ordered by rank. Each
    merged token must be produced by exactly one merge, ranked after the merges that produce its parts.
    """

    def __init__(self, alphabet: np.ndarray, merges: np.ndarray) -> None:
        token_symbols = {
            token: (symbol,) for symbol, token in enumerate(alphabet.tolist())
        }
        for left, right, result in merges.tolist():
            if (
                result in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    "Every token must be made by one merge, which comes after the merges of its parts."
                )
            token_symbols[result] = token_symbols[left] + token_symbols[right]
        self.alphabet = alphabet
        self.merges = merges
        self.size = max(token_symbols) + 1
        self.pairs = pd.Index(merges[:, 0] * self.size + merges[:, 1])
        self.made_at = np.full(self.size, -1)
        self.made_at[merges[:, 2]] = np.arange(len(merges))

        lengths = np.array([len(symbols) for symbols in token_symbols.values()])
        tokens, counts = self.merge_exactly(
            np.array([symbol for word in token_symbols.values() for symbol in word]),
            lengths,
        )
        self_encoding = tokens[np.repeat(counts == 1, counts)]
        self._build_trie(
            {token: token_symbols[token] for token in self_encoding.tolist()}
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and return a flat token array and the token count per word."""
        candidates, word_idx = self.propose(symbols, lengths)
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_idx[
                pair_starts[
                    ~self.compatible(
                        candidates[pair_starts], candidates[pair_starts + 1]
                    )
                ]
            ]
        ] = True

        counts = np.bincount(word_idx, minlength=len(lengths))
        reencoded, counts[failed] = self.merge_exactly(
            symbols[np.repeat(failed, lengths)], lengths[failed]
        )
        is_reencoded = np.repeat(failed, counts)
        tokens = np.empty(len(is_reencoded), np.int32)
        tokens[is_reencoded], tokens[~is_reencoded] = (
            reencoded,
            candidates[~failed[word_idx]],
        )
        return tokens, counts

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest-match tokens and their word indices. Tokens never cross a word boundary."""
        longest_match = self.alphabet[symbols]
        match_ends = np.arange(1, len(symbols) + 1)
        start = np.flatnonzero(symbols < 256)
        node, depth = symbols[start], 1
        while len(start):
            edge = self.edges.get_indexer(
                node * NUM_SYMBOLS + symbols.take(start + depth, mode="clip")
            )
            start = start[edge >= 0]
            node = edge[edge >= 0] + NUM_SYMBOLS
            depth = depth + 1
            matched = np.flatnonzero(self.token_at[node] >= 0)
            longest_match[start[matched]], match_ends[start[matched]] = (
                self.token_at[node[matched]],
                start[matched] + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = lengths_to_offsets(lengths)[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions]
            positions = positions[symbols[positions - 1] < 256]
        return longest_match[is_token_start], owners(lengths)[is_token_start]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its own bytes.

        Merges adjacent to the token boundary are undone in reverse rank order. A pair is invalid if the two subtokens
        exposed at the boundary would have merged before the merge just undone. On rank ties, the leftmost merges first.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pair_idx):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_valid[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self.made_at[left], self.made_at[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.merges[left_rank, 1], left)
            right = np.where(undo_left, right, self.merges[right_rank, 0])
        return is_valid

    def merge_exactly(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``encode`` by applying each word's lowest-rank merge until none remain."""
        tokens = self.alphabet[symbols]
        positions = np.arange(len(symbols))
        sizes = lengths
        ranks = np.full(len(symbols), _STALE)
        output = np.full(len(symbols), -1)
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            stale_idx = np.flatnonzero(ranks == _STALE)
            ranks[stale_idx] = self._rank(tokens[stale_idx], tokens[stale_idx + 1])
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE_RANK
            done_idx = ranges(offsets[:-1][is_done], sizes[is_done])
            output[positions[done_idx]] = tokens[done_idx]

            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(is_done, _STALE, min_ranks), sizes)
            )
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(
                    run_starts(merge_idx - np.arange(len(merge_idx))), merge_idx, 0
                )
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            tokens[merge_idx] = self.merges[ranks[merge_idx], 2]
            keep_mask = np.ones(len(tokens), bool)
            keep_mask[done_idx] = keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = _STALE

            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[~is_done]
            keep_idx = np.flatnonzero(keep_mask)
            tokens = tokens[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
        return output[output >= 0], np.bincount(
            owners(lengths)[output >= 0], minlength=len(lengths)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a missing pair, which the bitmask converts to _NO_MERGE_RANK.
        return self.pairs.get_indexer(left * self.size + right) & _NO_MERGE_RANK

    def _build_trie(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the trie. Nodes below ``NUM_SYMBOLS`` are single symbols; edge ``i`` leads to node ``NUM_SYMBOLS + i``."""
        children, token_by_node = {}, {}
        for token, (node, *rest) in token_symbols.items():
            for symbol in rest:
                node = children.setdefault(
                    node * NUM_SYMBOLS + symbol, NUM_SYMBOLS + len(children)
                )
            token_by_node[node] = token
        self.edges = pd.Index(np.fromiter(children, np.int64))
        self.token_at = np.full(NUM_SYMBOLS + len(children), -1)
        self.token_at[list(token_by_node)] = list(token_by_node.values())
