"""Token counts that survive edits without encoding whole texts again.

A tokenizer first splits a text into pieces (words, numbers, runs of spaces) and encodes
each on its own. Per document a segment tree keeps the token count of every 64 pieces, and
sums above them. An edit encodes the segments it touches, starts early enough for pieces
whose end it may shift, and stops as soon as the new pieces meet an old boundary; then
only the sums above the changed leaves are updated.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from shopwave.session import table_path

#: How the tokenizer splits texts into pieces.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SEGMENT = 64
#: Distinct pieces remembered per task, with their counts.
REMEMBERED = 1 << 20

#: What the counting job masks: e-mail addresses and long numbers.
MASKS = ((regex.compile(r"[\w.+-]{1,64}+@[\w-]+(?:\.[\w-]+)+"), "<email>"), (regex.compile(r"\d[\d -]{9,}\d"), "<number>"))


class TokenCounter:
    """Counts the tokens of pieces under a ranked byte-pair vocabulary."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, int] = {}

    def of(self, pieces: list[str]) -> list[int]:
        known = self._known
        counts = list(map(known.get, pieces))
        if None in counts:
            if len(known) > REMEMBERED:
                known.clear()
            for i, count in enumerate(counts):
                if count is None:
                    piece = pieces[i]
                    counts[i] = len(self._encoding.encode_ordinary(piece))
                    if len(piece) < 64:
                        known[piece] = counts[i]
        return counts


class CountedText:
    """A text with the segment tree of its token counts."""

    def __init__(self, text: str, counter: TokenCounter):
        self.text, self._counter = text, counter
        pieces = PIECES.findall(text)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        self.bounds = np.concatenate(([0], ends[SEGMENT - 1:-1:SEGMENT], [len(text)]))  # leaf i is text[bounds[i]:bounds[i + 1]]
        counts = np.fromiter(counter.of(pieces), np.int64, len(pieces))
        leaves = len(self.bounds) - 1
        self._first = 1 << (leaves - 1).bit_length()
        self._tree = np.zeros(2 * self._first, np.int64)
        if len(counts):
            self._tree[self._first:self._first + leaves] = np.add.reduceat(counts, np.arange(0, len(counts), SEGMENT))
        size = self._first
        while size > 1:
            self._tree[size // 2:size] = self._tree[size:2 * size].reshape(-1, 2).sum(axis=1)
            size //= 2
        self.encoded = 0

    @property
    def tokens(self) -> int:
        return int(self._tree[1])

    def _set(self, leaf: int, count: int) -> None:
        node = self._first + leaf
        change = count - self._tree[node]
        while node and change:
            self._tree[node] += change
            node //= 2

    def _settled(self, bound: int, start: int) -> bool:
        """Whether the piece before ``bound`` ends there whatever follows ``start``."""
        return bound == 0 or (start - bound > 2 and not self.text[bound:start].isspace())

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace ``text[start:end]`` and bring the counts up to date."""
        first = int(np.searchsorted(self.bounds[:-1], start, "right")) - 1
        while first > 0 and not self._settled(int(self.bounds[first]), start):
            first -= 1
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        last = max(first + 1, int(np.searchsorted(self.bounds, end)))
        old = self.bounds[last:] + shift
        begin, pieces, at = int(self.bounds[first]), [], 0
        stop = begin
        for piece in PIECES.finditer(self.text, begin):
            if stop >= start + len(new):
                at = int(np.searchsorted(old, stop))
                if at < len(old) and old[at] == stop:
                    break
            pieces.append(piece[0])
            stop = piece.end()
        else:
            at = len(old) - 1
        self.encoded += stop - begin
        self.bounds[last:] = old
        self.bounds[first + 1:last + at] = stop
        self._set(first, sum(self._counter.of(pieces)))
        for leaf in range(first + 1, last + at):
            self._set(leaf, 0)


def find_edits(text: str, masks) -> list[tuple[int, int, str]]:
    """Replacements for the matches of all masks, last one first. Of matches that overlap, the
    first counts."""
    found = sorted((m.start(), m.end(), new) for pattern, new in masks for m in pattern.finditer(text))
    edits = []
    for start, end, new in found:
        if not edits or start >= edits[-1][1]:
            edits.append((start, end, new))
    return edits[::-1]


def count_masked(docs: DataFrame, vocabulary: bytes, masks=MASKS) -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_masked, n_chars_recounted`` per row: tokens of
    the whole text, then after every match of ``masks`` (patterns and what replaces them)
    is replaced, and how many characters that took to encode again.

    ``vocabulary`` is the content of a file of base64 tokens and ranks. Null texts are
    empty. Other columns of ``docs`` are ignored.
    """
    def run(batches):
        counter = TokenCounter(vocabulary)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = CountedText(value.as_py() or "", counter)
                before, edits = text.tokens, find_edits(text.text, masks)
                for edit in edits:
                    text.edit(*edit)
                rows.append((before, len(edits), text.tokens, text.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "n_edits", "n_tokens_masked", "n_chars_recounted"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_edits long, n_tokens_masked long, n_chars_recounted long")


def read_vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that ``TOKENIZER_DIR`` names. The
    driver reads it, and tasks get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document before and after contact data and long numbers are masked."""
    return count_masked(spark.read.parquet(table_path(base, "documents")), read_vocabulary())
