"""Rearranged texts against a plain model, and the cut set against a list of line ends. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from bloomcart.llm.fill_in_middle import SPAN, BitmapContainer, CutSet, Markers, RunContainer, fill_in_middle, original_text

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def line_ends(text):
    ends = [0]
    for line in LINES.findall(text):
        ends.append(ends[-1] + len(line))
    return ends


def plain_model(doc_id, text, seed, percent, spm_percent):
    """Form, lengths and output by the definition."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    ends = line_ends(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return len(ends) - 1, "plain", None, None, text
    a, b = sorted((ends[h1 % len(ends)], ends[h2 % len(ends)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < spm_percent:
        return len(ends) - 1, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("text", [
    "", "\n", "a", "a\n", "\na", "\n" * (SPAN + 9), "x" * (SPAN - 1) + "\n", "x" * (SPAN - 1) + "\ny", "x" * SPAN, "x" * SPAN + "\n",
    "x" * 2 * SPAN, "é\n" * SPAN, "x" * (SPAN - 1) + "\n" * (SPAN + 9) + "\U0001f600"])
def test_cut_set_selects_every_line_end(text):
    cuts, ends = CutSet(text), line_ends(text)
    ranks = range(len(ends)) if len(ends) < 100 else [0, 1, *range(2, len(ends), 977), len(ends) - 2, len(ends) - 1]
    assert len(cuts) == len(ends)
    assert [cuts.select(rank) for rank in ranks] == [ends[rank] for rank in ranks]


def test_containers_follow_the_density():
    rng = random.Random(1)
    assert isinstance(CutSet("\n" * 9000).containers[0], RunContainer)
    assert isinstance(CutSet("".join(rng.choice("a\n") for _ in range(SPAN))).containers[0], BitmapContainer)


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (40, 0)])
def test_output_equals_plain_model_and_restores(spark, percent, spm_percent):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["a", "é<", "\n", "\r", "S>", "\U0001f600", " "]) for _ in range(rng.randrange(60)))) for i in range(200)]
    rows += [(200, None), (201, "x<P>\ny"), (202, "<"), (None, "a\nb\nc"), (3, "another\ntext\nof one id"), rows[5], (-4, "a\n" * 100_000)]
    table = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, cut string")
    moved = fill_in_middle(table, 7, percent, spm_percent)
    found = moved.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    expected = [(i, *plain_model(i, text or "", 7, percent, spm_percent), text or "") for i, text in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert fill_in_middle(table.limit(0)).collect() == []


@pytest.mark.parametrize("markers", [("<P>", "<S>", ""), ("ab", "ba", "c"), ("a", "a", "b"), ("aa", "b", "c"), ("a", "ab", "c")])
def test_markers_that_could_be_misread_are_refused(markers):
    with pytest.raises(ValueError):
        Markers(*markers)
