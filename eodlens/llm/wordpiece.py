"""Greedy word-piece counts in one pass over each word.

The vocabulary is a trie whose nodes know, for the moment when no child fits
the next character, how many pieces the text so far gives up and which node
the rest stands at. Counting needs neither backtracking nor the pieces.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eodlens.llm.text_bytes import IS_SPACE

WORD_START = "▁"
REMEMBERED = 500_000  # counts of words that a task keeps at a time
SPACES = "".join(chr(i) for i in range(256) if IS_SPACE[i])


class PieceCounter:
    """Counts the pieces of words under greedy longest match from the left.

    Pieces that begin a word start with WORD_START; a character that no piece
    covers counts as one piece per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p and WORD_START not in p[1:]}
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        parents = [(0, "")]

        def child(node: int, char: str) -> int:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
                whole.append(False)
                parents.append((node, char))
            return self.next[node][char]

        for char in sorted({c for p in pieces for c in p}):  # first, so that each has a node below the root
            child(0, char)
        for piece in pieces:
            node = 0
            for char in piece:
                node = child(node, char)
            whole[node] = True
        n = len(self.next)
        self.fail, self.popped, self.left = [0] * n, [0] * n, [0] * n
        level = list(self.next[0].values())
        while level:  # by depth: a failure link leads to a shorter text
            for node in level:
                parent, char = parents[node]
                if whole[node]:
                    self.popped[node] = 1
                elif parent == 0:
                    self.popped[node] = 0 if char == WORD_START else len(char.encode())
                else:
                    at, count = self.fail[parent], self.popped[parent]
                    while char not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.next[at][char], count
                self.left[node] = self.popped[node] + self.left[self.fail[node]]
            level = [x for node in level for x in self.next[node].values()]

    def count(self, word: str) -> int:
        """Pieces of one word, given without WORD_START."""
        children, fail, popped = self.next, self.fail, self.popped
        node, total = children[0].get(WORD_START, 0), 0
        for char in word:
            if char not in children[0] or char == WORD_START:  # in no piece: all before it is settled
                total += self.left[node] + len(char.encode("utf-8", "surrogatepass"))
                node = 0
                continue
            while char not in children[node]:
                total += popped[node]
                node = fail[node]
            node = children[node][char]
        return total + self.left[node]


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document under a piece vocabulary.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are cut at ASCII white space. A text that is null, empty or blank has 0 of
    both; every input row gives a row.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(list(pieces))  # bounded by the tokenizer's size

    def run(batches):
        counter, known = PieceCounter(vocabulary.value), {}
        blank = str.maketrans(SPACES, " " * len(SPACES))
        for batch in batches:
            words_in, tokens_in = [], []
            for text in batch.column("text").to_pylist():
                words = [w for w in (text or "").translate(blank).split(" ") if w]
                try:
                    total = sum(map(known.__getitem__, words))
                except KeyError:
                    if len(known) > REMEMBERED:
                        known = {}
                    for word in set(words).difference(known):
                        known[word] = counter.count(word)
                    total = sum(map(known.__getitem__, words))
                words_in.append(len(words))
                tokens_in.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words_in, pa.int64()), pa.array(tokens_in, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint"))
