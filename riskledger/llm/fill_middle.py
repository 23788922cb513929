"""Fill-in-the-middle training texts: a document is cut at two line ends and its middle moved to the end.

A text is divided into blocks of fixed size. A Fenwick tree over them counts the line breaks and characters
of each block, so the block that holds a given line's end is found in logarithmic time, with the characters
before it; only that block is then searched.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024


class LineIndex:
    """Finds where the lines of a text end, in bytes and characters. A line ends behind ``\\n`` or with the text."""

    def __init__(self, text: str, block_bytes: int = BLOCK_BYTES):
        self.raw, self._block_bytes = text.encode(), block_bytes
        self._codes = np.frombuffer(self.raw, np.uint8)
        starts = np.arange(0, len(self.raw), block_bytes)
        self._breaks = int(np.count_nonzero(self._codes == ord("\n")))
        self.lines = self._breaks + bool(self.raw and not self.raw.endswith(b"\n"))
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            counts[1:, 0] = np.add.reduceat(self._codes == ord("\n"), starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(_begins_character(self._codes), starts, dtype=np.int64)
        # Node i of the tree holds the sum of the (i & -i) blocks that end with block i.
        sums, at = np.cumsum(counts, 0), np.arange(len(counts))
        self._tree = (sums - sums[at - (at & -at)]).tolist()

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the ``line``-th line; 0 is the beginning of the text."""
        if line <= 0:
            return 0, 0
        block = breaks = chars = 0
        step = 1 << len(self._tree).bit_length()
        while step := step >> 1:
            below = block + step
            # Go on past blocks that hold fewer line breaks than needed.
            if below < len(self._tree) and breaks + self._tree[below][0] < line:
                block, breaks, chars = below, breaks + self._tree[below][0], chars + self._tree[below][1]
        begin = block * self._block_bytes
        if line > self._breaks:
            return len(self.raw), chars
        codes = self._codes[begin : begin + self._block_bytes]
        size = int(np.flatnonzero(codes == ord("\n"))[line - breaks - 1]) + 1
        return begin + size, chars + int(np.count_nonzero(_begins_character(codes[:size])))


def _begins_character(codes: np.ndarray) -> np.ndarray:
    """Whether each UTF-8 byte is the first of its character."""
    return (codes & 0xC0) != 0x80


def rearranged(text: str, doc_id: int | None, seed: int, middle_percent: int, suffix_first_percent: int) -> tuple:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for one text."""
    index = LineIndex(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= middle_percent:
        return index.lines, "plain", None, None, text
    cuts = sorted((first % (index.lines + 1), second % (index.lines + 1)))
    (a, a_chars), (b, b_chars) = map(index.end_of, cuts)
    prefix, middle, suffix = (part.decode() for part in (index.raw[:a], index.raw[a:b], index.raw[b:]))
    if order % 100 < suffix_first_percent:
        return index.lines, "spm", a_chars, b_chars - a_chars, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.lines, "psm", a_chars, b_chars - a_chars, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, middle_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Every document's text with its middle lines moved to the end, for training models that fill gaps.

    Adds to ``doc_id``: ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: text left as it is, because it is
    empty or null, holds a marker itself, or isn't among the ``middle_percent`` of rows to change. Lengths are null
    for plain rows. Cuts depend on ``seed`` and ``doc_id`` alone, so reruns agree and rows with one id are cut by the
    same draw; a null id draws like an empty one. Other columns are neither read nor returned. An empty table gives no rows.
    """

    def make():
        def on_slice(rows):
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                yield (doc_id, *rearranged(text or "", doc_id, seed, middle_percent, suffix_first_percent))

        return on_slice

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_rows(docs.select("doc_id", "text"), make, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a row of :func:`fill_in_middle`, put together from its output and form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    suffix_last = F.concat(parts[1], parts[3], parts[2])
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", suffix_last).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))
