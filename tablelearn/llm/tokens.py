"""Token ids of byte-level BPE vocabularies stored as ``tokenizers`` JSON files.

Texts are cut into pieces at word boundaries, many texts at once. Each distinct
piece is encoded once, by ``tiktoken``, and remembered for the texts to come.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of ASCII, Latin letters and common punctuation only, which are cut by byte values.
_SIMPLE_TEXT = re.compile(r"[\t-\r -~¡¿«»·§À-ÖØ-öø-ÿ]*")
_END, _WHITE, _LETTER, _DIGIT, _OTHER, _FOLLOWING = range(6)
CACHED_PIECES = 600_000
CHUNK_CHARS = 8_000_000


def _kinds() -> np.ndarray:
    """Kind of character that each UTF-8 byte of a simple text begins."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[0] = _END
    kinds[[*range(9, 14), 32]] = _WHITE
    kinds[[*range(65, 91), *range(97, 123), 0xC3]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[0x80:0xC0] = _FOLLOWING
    return kinds


_KIND = _kinds()


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where ``SPLIT`` begins new pieces in the bytes of simple texts that each end with a zero byte.

    The zero bytes are pieces of their own.
    """
    kind = _KIND[data]
    following = np.flatnonzero(kind == _FOLLOWING)
    kind[following] = kind[following - 1]
    new = np.ones(len(data), bool)
    new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _END)
    # The last of the white characters before a word stands alone, or joins the word if it is a space.
    words = np.flatnonzero((kind[:-1] == _WHITE) & (kind[1:] > _WHITE)) + 1
    new[words - 1] = True
    new[words[data[words - 1] == 32]] = False
    marks = np.flatnonzero(new & (data == 39))
    after, second = data[marks + 1], data[np.minimum(marks + 2, len(data) - 1)]
    short = np.isin(after, np.frombuffer(b"stmd", np.uint8))
    long = ((after == 114) | (after == 118)) & (second == 101) | (after == 108) & (second == 108)   # re, ve, ll
    new[marks[short | long] + 1] = False
    new[marks[short] + 2] = True
    new[marks[long] + 3] = True
    return np.flatnonzero(new)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe(dict):
    """Encodes texts to packed little-endian ids (``dtype``); maps each remembered piece, as bytes, to its ids."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        symbol = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.ranks = {bytes(symbol[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=special)
        self.encode_piece = self.encoding._encode_single_piece
        self.special = tuple(special)
        self.dtype = np.dtype("<u2" if self.encoding.max_token_value < 65536 else "<u4")

    def __missing__(self, piece: bytes) -> bytes:
        if piece == b"\0":   # the end of a text
            return b""
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = array(self.dtype.char, self.encode_piece(piece)).tobytes()
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        out: list[bytes] = []
        simple: list[int] = []
        waiting: list[str] = []
        chars = 0
        for text in texts:
            text = text or ""
            if _SIMPLE_TEXT.fullmatch(text) and not any(s in text for s in self.special):
                simple.append(len(out))
                waiting.append(text)
                chars += len(text)
                out.append(b"")
            else:
                out.append(np.array(self.encoding.encode(text, allowed_special="all"), self.dtype).tobytes())
            if chars >= CHUNK_CHARS:
                self._encode_simple(waiting, simple, out)
                simple, waiting, chars = [], [], 0
        if simple:
            self._encode_simple(waiting, simple, out)
        return out

    def _encode_simple(self, texts: list[str], places: list[int], out: list[bytes]) -> None:
        """Put the ids of simple texts into their places of ``out``."""
        joined = ("\0".join(texts) + "\0").encode()
        data = np.frombuffer(joined, np.uint8)
        starts = piece_starts(data)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
        _, limits, content = pieces.dictionary.buffers()
        limits = np.frombuffer(limits, np.int32, len(pieces.dictionary) + 1).tolist()
        content = content.to_pybytes()
        ids = [self[content[a:b]] for a, b in zip(limits, limits[1:])]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        known, which = np.frombuffer(b"".join(ids), self.dtype), pieces.indices.to_numpy()
        n = sizes[which]
        ends = np.cumsum(n)
        tokens = known[np.repeat((np.cumsum(sizes) - sizes)[which] - ends + n, n) + np.arange(ends[-1])].tobytes()
        bounds = ends[data[starts] == 0] * self.dtype.itemsize
        for place, a, b in zip(places, np.append(0, bounds[:-1]).tolist(), bounds.tolist()):
            out[place] = tokens[a:b]

    def token_bytes(self) -> np.ndarray:
        """Length in bytes of each id's text."""
        sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, i in (self.ranks | {s.encode(): self.encoding._special_tokens[s] for s in self.special}).items():
            sizes[i] = len(token)
        return sizes


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)
