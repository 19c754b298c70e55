"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two of its line ends into prefix, middle and suffix, and the middle is moved to the end.
The places where a text may be cut are kept as a compressed set of character offsets: containers of 65,536
offsets each hold a sorted array, a bitmap or runs, whichever is smallest, and the running total of their
sizes leads from the number of a line end to its container, which selects the offset.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = 1 << 16  # offsets that one container covers
NEWLINE = ord("\n")


@dataclass(frozen=True)
class Markers:
    """Strings that stand before prefix, suffix and middle."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = [self.prefix, self.suffix, self.middle]
        if not all(marks) or {mark[0] for mark in marks} & set("".join(mark[1:] for mark in marks)):
            raise ValueError("markers must start with a character that they hold nowhere else")
        if any(one.startswith(other) for one, other in permutations(marks, 2)):
            raise ValueError("no marker may start with another one")


class ArrayContainer:
    """Few offsets, sorted."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


class BitmapContainer:
    """Many offsets, one bit each, with the number of bits before every word."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[offsets] = 1
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word], bitorder="little"))[rank - self.before[word]])


class RunContainer:
    """Runs of neighbouring offsets, with the number of offsets before every run."""

    def __init__(self, offsets: np.ndarray):
        first = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
        self.starts, self.before = offsets[first].astype(np.uint16), first

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(offsets: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container of sorted ``offsets`` below SPAN."""
    runs = 1 + int(np.count_nonzero(np.diff(offsets) != 1))
    sizes = {ArrayContainer: 2 * len(offsets), RunContainer: 4 * runs, BitmapContainer: SPAN // 8}
    return min(sizes, key=sizes.get)(offsets)


class CutSet:
    """The offsets at which a text may be cut: its start, and the end of every line."""

    def __init__(self, text: str):
        self.bases, self.containers, self.totals = [], [], []
        total = 0
        for base in range(0, len(text) + 1, SPAN):
            # An offset is a line end if a newline, or nothing more, stands at it.
            before = text[max(0, base - 1):base + SPAN - 1]
            codes = np.frombuffer(before.encode("utf-32-le", "surrogatepass"), np.uint32)
            offsets = np.flatnonzero(codes == NEWLINE) + (base == 0)
            if base == 0:
                offsets = np.concatenate(([0], offsets))
            if len(text) < base + SPAN and (not len(offsets) or offsets[-1] != len(text) - base):
                offsets = np.append(offsets, len(text) - base)
            if len(offsets):
                total += len(offsets)
                self.bases.append(base)
                self.containers.append(container(offsets))
                self.totals.append(total)

    def __len__(self) -> int:
        return self.totals[-1]

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        at = bisect_right(self.totals, rank)
        return self.bases[at] + self.containers[at].select(rank - (self.totals[at - 1] if at else 0))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "start", "end")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of lines, and the offsets at which the middle starts and ends."""
    rows = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
        cuts = CutSet(text.as_py() or "")
        start, end = sorted((a % len(cuts), b % len(cuts)))
        rows.append((len(cuts) - 1, cuts.select(start), cuts.select(end)))
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ((), (), ()))],
                                      ["n", "start", "end"])


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   markers: Markers = Markers()) -> DataFrame:
    """``doc_id``, the number of lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for
    every row of ``documents``.

    ``percent`` of the texts are rearranged: to prefix, suffix, middle (``psm``), or to suffix, prefix, middle
    (``spm``) for ``suffix_first_percent`` of them. The others, empty texts and texts that hold a marker stay
    as they are (``plain``). ``seed`` and ``doc_id`` alone decide, so reruns agree; rows with one id are cut by
    the same numbers, and a null id counts as an empty one. A null text is empty. Other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = documents.select("doc_id", text.alias("text"), F.array(*draws).alias("draws"))
    drawn = drawn.withColumn("cut", _cuts("text", F.col("draws")[0], F.col("draws")[1]))

    marked = [F.contains("text", F.lit(mark)) for mark in (markers.prefix, markers.suffix, markers.middle)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draws")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    start, end = F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.substring("text", F.lit(1), start))
    middle = F.concat(F.lit(markers.middle), F.substring("text", start + 1, end - start))
    suffix = F.concat(F.lit(markers.suffix), F.substring("text", end + 1, F.length("text")))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)) \
        .otherwise(F.concat(prefix, suffix, middle))
    moved = F.col("form") != "plain"
    return drawn.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.end") - F.col("cut.start")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    def between(start: str, end: str | None) -> Column:
        begin = F.locate(start, output) + len(start)
        return F.substring(output, begin, (F.locate(end, output) if end else F.length(output) + 1) - begin)

    p, s, m = markers.prefix, markers.suffix, markers.middle
    return F.when(form == "plain", output).when(form == "spm", F.concat(between(p, m), between(m, None), between(s, p))) \
        .otherwise(F.concat(between(p, s), between(m, None), between(s, m)))


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of output and restored text for every document."""
    moved = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return moved.select(F.col("doc_id").cast("long").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
