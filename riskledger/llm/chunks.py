"""Token ids of whole texts, encoding each distinct piece between white space only once.

Both tokenizer files used here cut a text before white space that follows a visible character,
so a text's ids are the ids of its pieces one after the other. Natural text repeats its words,
which makes looking pieces up several times faster than encoding every text from its start.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

#: Pieces a worker remembers; then it starts afresh, so its memory stays bounded.
REMEMBERED = 1_000_000

_BLANK = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
#: White space beyond ASCII as the tokenizers see it, in UTF-8.
_WIDE_BLANKS = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
_WIDE_LEADS = np.isin(np.arange(256), [c[0] for c in _WIDE_BLANKS])

_LOADED: dict[str, PieceEncoder] = {}


def _blanks(codes: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to white space."""
    blank = _BLANK[codes]
    if len(leads := np.flatnonzero(_WIDE_LEADS[codes])):
        near = [codes[np.minimum(leads + i, len(codes) - 1)] for i in range(3)]
        for wide in _WIDE_BLANKS:
            found = leads[np.logical_and.reduce([near[i] == byte for i, byte in enumerate(wide)])]
            for i in range(len(wide)):
                blank[found + i] = True
    return blank


class PieceEncoder:
    """Encodes texts through a memory of pieces; ``encode_new`` gives the ids of pieces not yet known."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_new = encode_new
        self.forget()

    def forget(self) -> None:
        """Free the memory of pieces."""
        self._place: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _learn(self, pieces: list[str]) -> None:
        new = [p for p in pieces if p not in self._place]
        if len(self._place) + len(new) > REMEMBERED:
            self.forget()
            new = pieces
        ids = list(self._encode_new(new))
        self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
        self._ends.extend(accumulate(map(len, ids[1:]), initial=len(self._ids) + len(ids[0])) if ids else ())
        self._ids.extend(chain.from_iterable(ids))

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text (null: empty) as little-endian unsigned 32-bit integers."""
        column = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        if not len(column):
            return []
        data = column.buffers()[2]
        edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        codes = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
        blank = _blanks(codes)
        begins = np.zeros(len(codes) + 1, bool)
        begins[1:-1] = blank[1:] & ~blank[:-1]
        begins[edges - edges[0]] = True
        cuts = (np.flatnonzero(begins) + edges[0]).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self._learn(distinct)
        places = np.fromiter(map(self._place.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        ends, known = np.frombuffer(self._ends, np.int64), np.frombuffer(self._ids or array("I", [0]), np.uint32)
        sizes = ends[places + 1] - ends[places]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(ends[places] - before[:-1], sizes) + np.arange(before[-1])]
        at = before[np.searchsorted(cuts, edges)]
        return [ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def piece_encoder(key: str, make: Callable[[], Callable[[list[str]], Iterable[list[int]]]]) -> PieceEncoder:
    """The worker's encoder under this key; later tasks of the same worker go on with what it knows."""
    if key not in _LOADED:
        _LOADED[key] = PieceEncoder(make())
    return _LOADED[key]


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder on the tokenizers library for the given tokenizer definition."""

    def make() -> Callable[[list[str]], Iterable[list[int]]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda new: (e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))

    return piece_encoder(sha256(tokenizer_json.encode()).hexdigest(), make)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
