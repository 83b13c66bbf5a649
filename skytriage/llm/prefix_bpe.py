"""Byte-level BPE by a table of last tokens, with exact appends and edits.

For every byte prefix of a piece exactly one token can end its encoding.  The table
stores that token.  It is filled from left to right: among the tokens that end at a
byte, the right one is the one that stays separate from the last token before it.
Reading the table backwards from the end gives the ids.  A longer piece keeps the
entries of its unchanged prefix, so appending and editing redo only what follows.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the split pattern means it (Unicode White_Space).
_S = r"\t-\r \x85\xa0  -     　"
#: Splits a text into pieces that are encoded separately.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _S + r"\p{L}\p{N}]+"
           r"|[" + _S + r"]+(?![^" + _S + r"])|[" + _S + r"]+")
BLOCK_BYTES = 4_000_000
MAX_CACHED_PIECES = 500_000


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file; ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PrefixBpe:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, rank_file: bytes):
        import ahocorasick

        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self._ends_with = ahocorasick.Automaton()  # finds all tokens that end at each byte
        for token, i in self.ranks.items():
            self.tokens[i] = token
            self._ends_with.add_word(token.decode("latin-1"), (i, len(token)))
        self._ends_with.make_automaton()
        self._longest = max(map(len, self.ranks))
        self._separate: dict[int, bool] = {}
        self._split = regex.compile(PATTERN)
        self._pieces: dict[str, list[int]] = {}

    def stay_separate(self, a: int, b: int) -> bool:
        """Whether the bytes of two tokens in a row are encoded as just these two."""
        key = a << 32 | b
        if key not in self._separate:
            if len(self._separate) > 1_000_000:
                self._separate.clear()
            pair = [self.tokens[a], self.tokens[b]]
            self._separate[key] = self._merged(b"".join(pair)) == pair
        return self._separate[key]

    def _merged(self, text: bytes) -> list[bytes]:
        """Merges by rank, pair by pair: the definition, used for two tokens at a time."""
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], 1 << 40), k) for k in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """Last token of each non-empty prefix; ``known`` holds the entries of an unchanged prefix."""
        last = list(known or [])
        done = len(last)
        last += [-1] * (len(piece) - done)
        start = max(0, done + 1 - self._longest)
        separate = self._separate
        for end, (token, size) in self._ends_with.iter(piece[start:].decode("latin-1")):
            end += start
            if last[end] >= 0:
                continue
            before = end - size
            if before >= 0:
                known_pair = separate.get(last[before] << 32 | token)
                if known_pair or known_pair is None and self.stay_separate(last[before], token):
                    last[end] = token
            elif before == -1:
                last[end] = token
        return last

    def read_back(self, last: list[int]) -> list[int]:
        ids, at = [], len(last)
        while at:
            ids.append(token := last[at - 1])
            at -= len(self.tokens[token])
        return ids[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        ids = self._pieces.get(piece)
        if ids is None:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            ids = [whole] if whole is not None else self.read_back(self.last_tokens(raw))
            if len(piece) < 100:
                if len(self._pieces) >= MAX_CACHED_PIECES:
                    self._pieces.clear()
                self._pieces[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        return self._split.findall(text)

    def encode(self, text: str) -> list[int]:
        return [i for p in self.pieces(text) for i in self.encode_piece(p)]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids (unsigned 32-bit) of each text; each distinct stretch of a block is encoded once."""
        for block in _blocks(texts):
            cuts, first = _stretches(block)
            stretches = cuts.dictionary_encode()
            ids: list[int] = []
            start = [0]
            for s in stretches.dictionary.to_pylist():
                for p in self._split.findall(s):
                    ids += self.encode_piece(p)
                start.append(len(ids))
            flat, begin = np.array(ids, np.uint32), np.array(start)
            at = stretches.indices.to_numpy()
            size = np.diff(begin)[at]
            stop = np.concatenate([[0], np.cumsum(size)])
            out = flat[np.arange(stop[-1]) + np.repeat(begin[at] - stop[:-1], size)]
            docs = stop[first].tolist()
            yield from (out[a:b] for a, b in zip(docs[:-1], docs[1:], strict=True))


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row, done = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(size, done + BLOCK_BYTES, side="right")))
        yield texts.slice(row, stop - row)
        row, done = stop, int(size[stop - 1])


def _stretches(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cuts each text where white space follows a letter or sign, which no piece spans.

    Returns the stretches in a row and the index of each text's first one.  Letters of
    one or two bytes are told from white space; after others the text just stays whole.
    """
    _, offsets, data = block.buffers()
    at = np.frombuffer(offsets, np.int64)[block.offset: block.offset + len(block) + 1]
    low, high = int(at[0]), int(at[-1])
    raw = np.frombuffer(data, np.uint8)[low:high] if data is not None else np.zeros(0, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word = (~space) & (raw < 128)
    if len(raw) > 1:
        word[1:] |= (raw[1:] >= 128) & (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    inner = np.flatnonzero(space[1:] & word[:-1]) + 1
    cuts = np.union1d(inner, at - low)
    first = np.searchsorted(cuts, at - low)
    # an empty text has no stretch; texts that share a start share the index
    ends = np.concatenate([cuts, cuts[-1:]]) if len(cuts) == 1 else cuts
    bounds = pa.py_buffer((ends + low).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(ends) - 1, bounds, data), first


class EditableText:
    """A text and its ids that stay exact under appends and edits.

    An edit splits again from the last piece that ends well before it, until the new
    pieces meet an old piece border behind the edit; all other pieces keep their ids.
    """

    def __init__(self, bpe: PrefixBpe, text: str = ""):
        self.bpe, self.text = bpe, text
        self._parts = bpe.pieces(text)
        self._ids = [bpe.encode_piece(p) for p in self._parts]
        self._table: tuple[bytes, list[int]] = (b"", [])

    @property
    def ids(self) -> list[int]:
        return [i for p in self._ids for i in p]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Puts ``new`` in the place of ``text[start:stop]``."""
        ends = np.cumsum([len(p) for p in self._parts], dtype=np.int64)
        # the pattern looks at most two characters past a piece; those must lie before the edit
        keep = int(np.searchsorted(ends, start - 1))
        begin = int(ends[keep - 1]) if keep else 0
        self.text = self.text[:start] + new + self.text[stop:]
        shift = len(new) - (stop - start)
        borders = {int(e) + shift: k + 1 for k, e in enumerate(ends.tolist()) if e >= stop}
        parts, resume = [], len(self._parts)
        for m in self.bpe._split.finditer(self.text, begin):
            parts.append(m.group())
            if m.end() >= start + len(new) and m.end() in borders:
                resume = borders[m.end()]
                break
        self._ids[keep:resume] = [self._encode(p) for p in parts]
        self._parts[keep:resume] = parts

    def _encode(self, piece: str) -> list[int]:
        """Like ``encode_piece``, but goes on from the last table while the prefix is the same."""
        raw = piece.encode()
        if (whole := self.bpe.ranks.get(raw)) is not None:
            return [whole]
        same = len(os.path.commonprefix([raw, self._table[0]]))
        last = self.bpe.last_tokens(raw, self._table[1][:same])
        self._table = (raw, last)
        return self.bpe.read_back(last)


@functools.lru_cache(maxsize=1)
def _loaded(rank_file: bytes) -> PrefixBpe:
    return PrefixBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` the bytes they stand
    for.  A null text counts as empty; repeated rows, null ids and other columns do no harm.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(rank_file)
        for batch in batches:
            row, rows, held = 0, [], 0
            for ids in bpe.encode_column(batch.column(1)):
                rows.append((len(ids), ids.astype("<u4").tobytes(), bpe.decode(ids.tolist())))
                held += 5 * len(ids)
                if held > 2 * BLOCK_BYTES or row + len(rows) == len(batch):
                    columns = [batch.column(0).slice(row, len(rows)),
                               *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:], strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                    row, rows, held = row + len(rows), [], 0

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")
