"""Token ids and counts of whole texts.

Most text repeats a vocabulary, while running a subword merge costs about a
microsecond a byte.  Texts are therefore cut where the tokenizer always cuts as
well: before white space that follows other text, and between an ASCII letter and
a mark.  A distinct piece is encoded once per task and found again by the 64-bit hash
of its bytes.  Joining the pieces' ids gives exactly the ids of the
whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spendlens.llm import words as W

# What a task remembers, about 40 MB; with more, it starts anew at its next block.
KNOWN_PIECES = 1_000_000
KNOWN_IDS = 4_000_000
LEARNT_AT_ONCE = 5_000  # pieces in one call of the tokenizer, which takes much memory for each

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
_VISIBLE = (_BYTE > 32) & (_BYTE < 127)
_MARK = _VISIBLE & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57)) & (_BYTE != ord("'"))
# First bytes of two, three and four-byte characters that are never white space.
_LEAD2, _LEAD3, _LEAD4 = (_BYTE >= 0xC3) & (_BYTE < 0xE0), (_BYTE == 0xE0) | ((_BYTE >= 0xE4) & (_BYTE < 0xF0)), _BYTE >= 0xF0


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece begins: at the cuts described above and at every row."""
    if not len(data):
        return np.zeros(0, np.int64)
    lead = [np.zeros(len(data), bool) for _ in range(3)]
    for k, table in enumerate((_LEAD2, _LEAD3, _LEAD4)):
        lead[k][k + 2 :] = table[data[: -(k + 2)]]
    after_text = np.append(False, _VISIBLE[data[:-1]]) | (np.append(False, data[:-1] >= 0x80) & (lead[0] | lead[1] | lead[2]))
    cut = (_SPACE[data] & after_text) | (_MARK[data] & np.append(False, _LETTER[data[:-1]]))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def cuts_at_white_space(spec: dict) -> bool:
    """Whether the tokenizer file describes one that never joins text across white space.

    True for byte-level pre-tokenizers with their usual pattern and for patterns
    that drop white space.  Other tokenizers get every text in one piece.
    """
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0]
    own_pattern = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
    drops_space = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and "[^\\s" in first["pattern"].get("Regex", "")
    plain = all(not re.search(r"\s", t["content"]) and not t["lstrip"] and not t["rstrip"] for t in spec.get("added_tokens", []))
    folds = spec.get("normalizer") or {}
    known = all(n.get("type") in ("NFC", "Replace", "Lowercase") for n in folds.get("normalizers", [folds] if folds else []))
    return bool((own_pattern or drops_space) and plain and known)


class Pieces:
    """Ids of known pieces by hash, in sorted runs that are merged as they grow."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # hashes, first id, number of ids
        self.ids = np.zeros(1 << 16, "<u4")
        self.used = 0

    def __len__(self) -> int:
        return sum(len(r[0]) for r in self.runs)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each hash; -1 ids if unknown."""
        first, count = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1, np.int64)
        for known, at, n in self.runs:
            i = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[i] == hashes
            first[same], count[same] = at[i[same]], n[i[same]]
        return first, count

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """`hashes` are sorted and new."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(len(self.ids) + len(ids), "<u4"))
        self.ids[self.used : self.used + len(ids)] = ids
        run = (hashes, self.used + np.cumsum(counts) - counts, counts)
        self.used += len(ids)
        while self.runs and len(self.runs[-1][0]) < 2 * len(run[0]):
            both = [np.concatenate(x) for x in zip(self.runs.pop(), run, strict=True)]
            order = np.argsort(both[0], kind="stable")
            run = tuple(x[order] for x in both)
        self.runs.append(run)


class Encoder:
    """Encodes texts with a tokenizer file: `.json` of tokenizers, `.model` of sentencepiece."""

    def __init__(self, path: str):
        self.known = Pieces()
        self.specials: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda text: model.encode(text, num_threads=1)
            self.in_pieces = False
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
            from tokenizers import Tokenizer

            with open(path, encoding="utf-8") as f:
                spec = json.load(f)
            self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"] and not t["normalized"]}
            self.in_pieces = cuts_at_white_space(spec) and bool(self.specials)
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        """Encode new pieces in one call, with a special token between any two."""
        between, its_id = next(iter(self.specials.items()))
        ids = np.array(self.encode(between.join(pieces)), "<u4")
        ends = np.append(np.flatnonzero(ids == its_id), len(ids))
        self.known.add(hashes, ids[ids != its_id], np.diff(ends, prepend=-1) - 1)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For rows in blocks of about equal size: known ids, the first of them and their number for
        each piece, and the rows + 1 positions of the rows' pieces."""
        data, offsets = W.row_bytes(texts)
        first = 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + W.BLOCK_BYTES, side="right")) - 1)
            part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            held = part.tobytes() if self.in_pieces else b""
            yield self._in_pieces(part, own) if self.in_pieces and not any(s.encode() in held for s in self.specials) else self._whole(part, own)
            first = last

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text is one piece, which isn't remembered."""
        bounds = offsets.tolist()
        ids = [np.array(self.encode(data[a:b].tobytes().decode("utf-8", "replace")) if b > a else [], "<u4") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        count = np.array([len(i) for i in ids], np.int64)
        return np.concatenate(ids), np.cumsum(count) - count, count, np.arange(len(ids) + 1)

    def _in_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, at, inverse = np.unique(W.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        # Only here: positions found for a block point into the ids that are known now.
        if len(self.known) > KNOWN_PIECES or self.known.used > KNOWN_IDS:
            self.known = Pieces()
        first, count = self.known.find(hashes)
        new = np.flatnonzero(count < 0)
        for i in range(0, len(new), LEARNT_AT_ONCE):
            some = new[i : i + LEARNT_AT_ONCE]
            self._learn([data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(starts[at[some]].tolist(), ends[at[some]].tolist(), strict=True)], hashes[some])
        if len(new):
            missing = count < 0
            first[missing], count[missing] = self.known.find(hashes[missing])
        return self.known.ids, first[inverse], count[inverse], np.searchsorted(starts, offsets)


def count_tokens(texts: pa.Array, encoder: Encoder) -> np.ndarray:
    """The number of tokens of each text; null texts have none."""
    out = [np.zeros(0, np.int64)]
    for _, _, counts, rows in encoder(texts):
        out.append(np.diff(np.append(0, np.cumsum(counts))[rows]))
    return np.concatenate(out)


def token_ids(texts: pa.Array, encoder: Encoder) -> Iterator[np.ndarray]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    for known, first, counts, rows in encoder(texts):
        upto = np.append(0, np.cumsum(counts))
        ids = known[np.repeat(first - upto[:-1], counts) + np.arange(upto[-1])]
        bounds = upto[rows].tolist()
        yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def n_tokens(text: Column, path: str) -> Column:
    """Tokens of a text column, without begin, end or other added tokens; null and empty texts have none.

    Only the counts travel back from the Python workers.  `path` must be readable
    by every executor.
    """

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path)  # freed with the task, as the worker goes on to others
        for texts in batches:
            yield pa.array(count_tokens(texts, encoder))
        del encoder
        W.release_memory()

    return count(text)


def with_token_counts(docs: DataFrame, path: str, limit: int, text_col: str = "text") -> DataFrame:
    """`docs` with n_bytes, n_tokens and over_limit (more than `limit` tokens).

    Every row is kept, repeated ones too; existing columns of these three names
    are replaced.  Null texts count as empty: 0 bytes, 0 tokens.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text, path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
