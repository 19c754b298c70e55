"""Bounded samples of documents, as sparse n-gram vectors on which small linear models are fitted."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcart.llm.spans import characters, gram_buckets, text_slices


def gram_vectors(documents: DataFrame, label: str, label_type: str, gram: int, bits: int,
                 labels: Callable[[np.ndarray, np.ndarray], pa.Array] | None = None) -> DataFrame:
    """``label``, the distinct n-gram ``buckets`` of ``text`` and the share of each among the text's
    n-grams, in percent.

    ``labels`` gives the labels of texts from their bytes and offsets, if ``label`` is no column yet. That takes one
    Python process for each task; a step of its own before this one would take two, which stay in memory."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                buckets, at = gram_buckets(*characters(data, offsets), gram, bits)
                keys, counts = np.unique((np.repeat(np.arange(end - row), np.diff(at)) << bits) + buckets,
                                         return_counts=True)
                cuts = np.searchsorted(keys >> bits, np.arange(end - row + 1)).astype(np.int32)
                shares = 100 * counts / np.diff(at)[keys >> bits]
                yield pa.record_batch({
                    label: labels(data, offsets) if labels else batch[label].slice(row, end - row),
                    "buckets": pa.ListArray.from_arrays(cuts, pa.array((keys & ((1 << bits) - 1)).astype(np.int32))),
                    "shares": pa.ListArray.from_arrays(cuts, pa.array(shares.astype(np.float32)))})

    return documents.select(*[] if labels else [label], "text").mapInArrow(vectors, f"{label} {label_type}, buckets array<int>, shares array<float>")


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, a sample of bounded size (so it is broadcast)."""
    return documents.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")
