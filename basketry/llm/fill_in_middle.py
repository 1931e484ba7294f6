"""Fill-in-the-middle training texts: cut each document twice and move its middle to the end.

Both cuts fall between units of text (lines, sentences or words), so a cut needs the
place after the k-th unit. Each batch of texts becomes one wavelet matrix over the
classes of its UTF-8 bytes. It answers how many bytes of a class come before a place in
a few steps, whatever the length of the text. Sums of such ranks count unit ends or
characters, and bisection on them finds the cuts of all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of bytes. Only the first byte of a character counts as one.
OTHER, LINE_END, SPACE, STOP, CONTINUED = range(5)
CHARACTERS = (OTHER, LINE_END, SPACE, STOP)
#: What ends a unit; text after the last end is a unit too.
UNITS = {"line": (LINE_END,), "sentence": (LINE_END, STOP), "word": (LINE_END, SPACE)}

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Texts are indexed together up to so many bytes; a longer text is indexed by itself.
BLOCK_BYTES = 2**22


def _class_table() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[0x80:0xC0] = CONTINUED
    for group, members in ((LINE_END, b"\n"), (SPACE, b" \t\x0b\f\r"), (STOP, b".!?")):
        table[list(members)] = group
    return table


CLASS_OF_BYTE = _class_table()


class WaveletMatrix:
    """Ranks over a sequence of small numbers, a row of bits for each binary digit.

    Each row is sorted by the digits before it, ones after zeros. Besides the bits, it
    holds the number of ones before every 64th place.
    """

    def __init__(self, values: np.ndarray, digits: int) -> None:
        self.rows = []
        for digit in reversed(range(digits)):
            ones = (values >> digit) & 1
            bits = np.packbits(ones, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(bits)] = bits
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.rows.append((digit, words, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, value: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs from each ``start`` up to, but not including, ``end``."""
        for digit, words, before, zeros in self.rows:
            ends = []
            for at in (start, end):
                rest = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                ones = before[at >> 6] + np.bitwise_count(rest)
                ends.append(zeros + ones if value >> digit & 1 else at - ones)
            start, end = ends
        return end - start


def _count(matrix: WaveletMatrix, classes: Sequence[int], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return sum(matrix.rank(c, start, end) for c in classes)


def _after_unit(matrix: WaveletMatrix, ends: Sequence[int], start: np.ndarray, stop: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The least place with ``k`` unit ends between it and ``start``; ``stop`` if there are fewer."""
    low, high = start.copy(), stop.copy()
    while (low < high).any():
        middle = (low + high) // 2
        enough = _count(matrix, ends, start, middle) >= k
        low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
    return low


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str = "line") -> np.ndarray:
    """``n, prefix_chars, middle_chars`` per text.

    ``data`` holds the texts' bytes, text i from ``offsets[i]`` to ``offsets[i + 1]``.
    With n units, the cuts fall after the smaller and the larger of both ``draws`` modulo
    n + 1.
    """
    base, ends = int(offsets[0]), UNITS[unit]
    data = data[base : offsets[-1]]
    start, stop = offsets[:-1] - base, offsets[1:] - base
    matrix = WaveletMatrix(CLASS_OF_BYTE[data], 3)
    open_end = np.zeros(len(start), np.int64)
    full = stop > start
    open_end[full] = ~np.isin(CLASS_OF_BYTE[data[stop[full] - 1]], ends)
    n = _count(matrix, ends, start, stop) + open_end
    first, second = np.sort(draws % (n[:, None] + 1), axis=1).T
    first, second = (_after_unit(matrix, ends, start, stop, k) for k in (first, second))
    return np.stack([n, _count(matrix, CHARACTERS, start, first), _count(matrix, CHARACTERS, first, second)], axis=1)


def _blocks(offsets: np.ndarray):
    """Runs of texts with up to ``BLOCK_BYTES`` bytes, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield first, min(last, len(offsets) - 1)
        first = last


def _cuts(unit: str):
    @F.arrow_udf("struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>")
    def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        text = text.cast(pa.large_string())
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)], axis=1)
        found = [cut_texts(data, offsets[a : b + 1], draws[a:b], unit) for a, b in _blocks(offsets)]
        columns = np.concatenate(found).T if found else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix_chars", "middle_chars"])

    return cuts


def fill_in_middle(
    docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7,
    marks: Sequence[str] = MARKS,
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``n`` counts the
    text's units (``line``, ``sentence`` or ``word``). ``percent`` of the documents are
    rearranged, of these ``suffix_first`` percent with the suffix in front (``spm``), the
    others with the prefix (``psm``). The rest is ``plain``: its output is the text, its
    cuts are null. So are null and empty texts and those that hold a mark already. What
    happens to a document depends on ``seed``, its id and its text alone, so copies of a
    row get the same output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"h{k + 1}") for k in range(4)]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *draws)
    plain = (F.col("text") == "") | (F.col("h3") % 100 >= percent)
    for mark in marks:
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", form.alias("form"), _cuts(unit)("text", "h1", "h2").alias("cut"))
    head, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    parts = {
        "p": F.concat(F.lit(marks[0]), F.substring("text", 1, head)),
        "s": F.concat(F.lit(marks[1]), F.substring("text", head + middle + 1, F.length("text"))),
        "m": F.concat(F.lit(marks[2]), F.substring("text", head + 1, middle)),
    }
    output = F.when(F.col("form") == "plain", F.col("text"))
    for name in ("psm", "spm"):
        output = output.when(F.col("form") == name, F.concat(*[parts[part] for part in name]))
    cuts = [F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")]
    return cut.select("doc_id", "cut.n", "form", *cuts, output.alias("output"))


def restore_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks))
    # The first part, before the first mark, is empty.
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
