"""Packing tokenized documents, in order, into training sequences of a fixed length.

Sequences are cut where a document or sentence ends if that costs little
padding.  The best cuts of a stretch of tokens follow from dynamic programming:

    cost(j) = penalty(j) + min over i of cost(i) + size - (position(j) - position(i))

where i runs over the possible cuts at most `size` tokens before j.  A monotone
queue holds the candidates for that minimum, so each possible cut is handled
once.  Every partition is packed on its own in one pass: no shuffle, and a task
that is run again gives the same sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tokens import Encoder, token_ids
from spendlens.llm.words import release_memory

SENTENCE_PENALTY = 4.0  # a cut inside a document, in tokens of padding
WORD_PENALTY = 64.0  # a cut inside a sentence
LONGEST_STRETCH = 256  # longer stretches without a sentence end may be cut at this spacing
SEGMENT_TOKENS = 1 << 20  # tokens planned at once


def possible_cuts(sentence_end: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, with their penalties.

    `sentence_end` marks the tokens that close a sentence; `document_ends` are
    the positions after each document's last token.
    """
    inner = np.flatnonzero(sentence_end) + 1
    known = np.unique(np.concatenate([[0], inner, document_ends]))
    gaps = np.flatnonzero(np.diff(known) > LONGEST_STRETCH)
    extra = [np.arange(known[g] + LONGEST_STRETCH, known[g + 1], LONGEST_STRETCH) for g in gaps]
    extra = np.concatenate(extra) if extra else np.zeros(0, np.int64)
    positions = np.concatenate([known, extra])
    penalties = np.concatenate([np.full(len(known), SENTENCE_PENALTY), np.full(len(extra), WORD_PENALTY)])
    penalties[: len(known)][np.isin(known, document_ends, assume_unique=True)] = 0
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def best_cuts(positions: np.ndarray, penalties: np.ndarray, size: int) -> tuple[list[int], int]:
    """Cuts up to a last one in the final `size` tokens, and that last cut's position.

    What follows the last cut is left for the next stretch.
    """
    at, extra = positions.tolist(), (penalties + size).tolist()
    came_from = [0] * len(at)
    queue = deque([(0.0, 0, 0)])  # (cost + position, position, index), costs rising
    costs = [0.0]
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - size:
            queue.popleft()
        best = queue[0]
        came_from[j] = best[2]
        key = extra[j] + best[0]
        costs.append(key - here)
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    first = int(np.searchsorted(positions, at[-1] - size, side="right"))
    j = first + int(np.argmin(costs[first:]))
    cuts = []
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1], cuts[0] if cuts else 0


def tail_cuts(start: int, end: int) -> list[int]:
    """Cuts of the tokens left at the end of a partition: parts of power-of-two length need no padding."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def pack_stream(
    documents: Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]], sentence_ids: np.ndarray, size: int, first_sequence: int
) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents of one partition; each batch comes with its documents' ids."""
    held: list[tuple[pa.RecordBatch, np.ndarray, int]] = []  # one-row key, ids not yet placed, ids already placed
    total, sequence = 0, first_sequence

    def place(last: bool) -> pa.RecordBatch | None:
        nonlocal held, total, sequence
        if not held:
            return None
        ids = np.concatenate([x[1] for x in held])
        ends = np.cumsum([len(x[1]) for x in held])
        cuts, done = best_cuts(*possible_cuts(sentence_ids[np.minimum(ids, len(sentence_ids) - 1)], ends), size)
        if last:
            cuts += tail_cuts(done, len(ids))
            done = len(ids)
        bounds = np.unique(np.concatenate([[0], cuts, ends[ends < done]])).astype(np.int64)
        starts, stops = bounds[:-1], bounds[1:]
        document = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        before = np.array([x[2] for x in held], np.int64)
        begins = np.append(0, ends[:-1])
        placed = pa.Table.from_batches([x[0] for x in held]).combine_chunks().take(pa.array(document))
        columns = {name: placed[name].combine_chunks() for name in placed.column_names}
        columns |= {
            "start": pa.array(starts - begins[document] + before[document]),
            "length": pa.array(stops - starts),
            "doc_tokens": pa.array(np.array([x[2] + len(x[1]) for x in held], np.int64)[document]),
            "sequence_id": pa.array(sequence + window),
            "offset": pa.array(starts - np.append(0, cuts)[window]),
            "token_ids": pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids[:done].tobytes())]
            ),
        }
        sequence += len(cuts)
        k = int(np.searchsorted(ends, done, side="right"))
        rest = held[k:]
        if rest and begins[k] < done:
            key, own, placed_before = rest[0]
            rest[0] = (key, own[done - begins[k] :], placed_before + int(done - begins[k]))
        held, total = rest, len(ids) - done
        return pa.RecordBatch.from_pydict(columns)

    for keys, arrays in documents:
        for i, ids in enumerate(arrays):
            held.append((keys.slice(i, 1), ids, 0))
            total += len(ids)
            if total >= SEGMENT_TOKENS:
                yield place(last=False)
    if (batch := place(last=True)) is not None:
        yield batch


@cache
def sentence_end_ids(path: str) -> np.ndarray:
    """For each id of a tokenizers file, whether its token closes a sentence."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    out = np.zeros(max(vocabulary.values()) + 2, bool)
    for token, i in vocabulary.items():
        out[i] = token.removesuffix("</w>")[-1:] in (".", "!", "?")
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, keys: tuple[str, ...] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The pieces of all documents, with the sequence and offset where each lies.

    A document's ids are those of its whole text and then `end_id`; a null or
    empty text has only `end_id`.  Every row is packed, repeated ones too.
    Returns the key columns, start (the document's ids before the piece),
    length, doc_tokens, sequence_id, offset and token_ids (little-endian unsigned
    32-bit integers).  Other columns of `docs` are not carried.  An empty table
    gives no pieces.
    """
    text = "__text"
    given = docs.select(*keys, F.coalesce(F.col(text_col), F.lit("")).alias(text))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in given.select(*keys).schema]
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = np.array([end_id], "<u4")

        def documents() -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
            encoder = Encoder(tokenizer)
            for batch in batches:
                ids = token_ids(batch[text], encoder)
                yield batch.select(list(keys)), (np.append(x, closing) for x in ids)

        yield from pack_stream(documents(), sentence_end_ids(tokenizer), size, TaskContext.get().partitionId() << 33)
        release_memory()

    return given.mapInArrow(pack, ", ".join([*fields, *(f"{n} long" for n in numbers), "token_ids binary"]))


