"""Token ids of whole documents by a word-end BPE vocabulary.

The vocabulary drops white space and never joins tokens over it, so a text's ids are
the ids of its words in a row.  A block of documents is split and its words are
numbered by Arrow; each distinct word is encoded once and the ids are gathered by
array operations.  In such a vocabulary every token has one merge, its rank is its id,
and each piece of a word ends in a token that holds the end mark, so the byte-rank
encoder of ``tiktoken`` yields the same ids as the ``tokenizers`` library, several
times faster (tests compare the two).
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BLOCK_BYTES = 4_000_000
_SPACE = re.compile("[\t-\r ]")
_END = "</w>"


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text; ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokens:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks, ends = {}, np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ends[i] = token.endswith(_END) and token != _END
                ranks[bytes(letters[c] for c in token.removesuffix(_END)) + b"\n" * bool(ends[i])] = i
        self._ends = ends
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and where each word's ids start (one more entry closes the last)."""
        text = "\n".join(words.to_pylist()) + "\n"
        pieces = self._pieces.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        closes = np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))
        text = "\n".join(filter("\n".__ne__, pieces)) + "\n"
        ids = np.array(self._bpe.encode_ordinary(text) if len(text) > 1 else [], np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])
        n_before = np.cumsum(~closes)[closes]  # pieces up to the end of each word
        return ids, np.concatenate([[0], ends[n_before]])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids (unsigned 32-bit) of each text; null texts have none."""
        for block in _blocks(texts):
            if len(block) == 1 and pc.binary_length(block)[0].as_py() > BLOCK_BYTES and (parts := _cut(block[0].as_py()))[1:]:
                yield np.concatenate([ids for part in parts for ids in self.encode(pa.array([part]))])
                continue
            split = pc.ascii_split_whitespace(block)
            words = split.flatten().dictionary_encode()
            ids, start = self._encode_words(words.dictionary)
            at = words.indices.to_numpy()
            first, size = start[at], np.diff(start)[at]
            stop = np.concatenate([[0], np.cumsum(size)])
            out = ids[np.arange(stop[-1]) + np.repeat(first - stop[:-1], size)]
            docs = stop[split.offsets.to_numpy() - split.offsets[0].as_py()]
            yield from (out[a:b] for a, b in zip(docs[:-1].tolist(), docs[1:].tolist(), strict=True))


def _cut(text: str) -> list[str]:
    """The text in parts of a few MB that start at white space."""
    parts, at = [], 0
    while at < len(text):
        space = _SPACE.search(text, at + BLOCK_BYTES // 4)
        parts.append(text[at: (stop := space.start() if space else len(text))])
        at = stop
    return parts


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts of bounded size; a longer text comes alone."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row, done = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(size, done + BLOCK_BYTES, side="right")))
        yield texts.slice(row, stop - row)
        row, done = stop, int(size[stop - 1])


@functools.lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """One encoder per worker process, kept between tasks."""
    return WordTokens(vocabulary)
