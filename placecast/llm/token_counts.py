"""Linear-time greedy WordPiece token counting, without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each node's list of popped
tokens reduced to its length.
"""

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placecast.llm import ragged
from placecast.llm.columns import with_struct_fields
from placecast.llm.text import Words, map_texts
from placecast.llm.vocabulary import Vocabulary

# The trie has one root for word-initial pieces and one for continuation pieces.
_START, _REST = 0, 1
_NO_LINK = -1

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32


class PieceCounter:
    """A byte-level vocabulary trie that counts a word's pieces in one pass, without backtracking.

    When no edge matches the next byte, ``pops[node]`` is the number of pieces that greedy matching would emit,
    and the failure link ``links[node]`` points to the node for the remaining suffix.
    """

    def __init__(self, vocabulary: Vocabulary):
        children, terminal_nodes = _build_trie(vocabulary)
        self.edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.links = [_NO_LINK] * len(children)
        self.pops = [0] * len(children)

        # Traverse breadth first: a failure link points to a shallower node, whose own link is already computed.
        queue = deque([_START, _REST])
        while queue:
            node = queue.popleft()
            for byte, child in children[node].items():
                self.links[child], self.pops[child] = (
                    (_REST, 1)
                    if child in terminal_nodes
                    else self._fall_back(node, byte)
                )
                queue.append(child)

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the number of pieces popped."""
        n_popped = 0
        while node != _NO_LINK:
            n_popped += self.pops[node]
            node = self.links[node]
            if (child := self.edges.get(node << 8 | byte)) is not None:
                return child, n_popped
        return _NO_LINK, 0

    def count(self, word: bytes) -> int:
        """Count the pieces in ``word``, longest match first; return 0 if it cannot be tokenized."""
        get_child = self.edges.get
        node, n_pieces = _START, 0
        for byte in word:
            child = get_child(node << 8 | byte)
            if child is None:
                child, n_popped = self._fall_back(node, byte)
                n_pieces += n_popped
            node = child
        while node > _REST:
            n_pieces += self.pops[node]
            node = self.links[node]
        return n_pieces if node == _REST else 0


def _build_trie(vocabulary: Vocabulary) -> tuple[list[dict[int, int]], set[int]]:
    children: list[dict[int, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in ((_START, vocabulary.initial), (_REST, vocabulary.continuing)):
        for piece in pieces:
            node = root
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
    return children, terminal_nodes


class _TokenCountCache(dict):
    """A per-task cache of token counts for short words, cleared when it reaches its size limit."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        n_pieces = self.counter.count(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = n_pieces
        return n_pieces


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, in one pass and without a shuffle.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that cannot be tokenized
    counts as one token and is included in ``n_unknown``.

    Null or blank text yields three zeros. All rows are preserved, including duplicates, and empty input yields
    empty output. Existing columns with the output names are overwritten.
    """
    cache = _TokenCountCache(PieceCounter(vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        n_pieces = np.fromiter(
            map(cache.__getitem__, distinct_words), np.int64, len(distinct_words)
        )
        return ragged.to_struct_array(
            n_words=words.counts,
            n_tokens=words.totals(np.maximum(n_pieces, 1)),
            n_unknown=words.totals(n_pieces == 0),
        )

    return with_struct_fields(
        documents,
        map_texts(
            text_column,
            count_batch,
            "n_words bigint, n_tokens bigint, n_unknown bigint",
        ),
    )
