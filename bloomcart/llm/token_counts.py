"""Token counts of whole texts without encoding most of their words.

The vocabulary marks spaces with ``▁``, and no token goes on past the start of the next run of marks. So
a text falls into pieces, each a run of marks and what follows it, that are encoded apart from each other.
Which pieces are one token as a whole is proved once by encoding every token's own string; texts then look
their pieces up, and only pieces that are no whole token are merged.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
PIECE = re.compile(f"{SPACE}+[^{SPACE}]*")
KEPT_PIECES = 1 << 18  # merged pieces that a task remembers
KEPT_CHARS = 64        # longest piece that it remembers


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> set[str]:
    """The pieces of text that the model encodes as exactly one token.

    Raises ValueError for a model whose texts can't be cut before every run of spaces: one with a token
    that spans two pieces, or one that changes more of a text than its spaces."""
    tokens = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", token) for token in tokens):
        raise ValueError("the vocabulary has tokens that span several words")
    probe = " a  É ﬁ\tⅨ ½\r\n é "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("the model changes texts before encoding them")
    # The encoder puts one mark before a text, so a piece is encoded without its first mark.
    proved = {token for i, token in enumerate(tokens) if token[0] == SPACE != token and model.encode(token[1:]) == [i]}
    return proved | {SPACE} if model.encode("a ") == [*model.encode("a"), model.piece_to_id(SPACE)] else proved


class PieceCounts(dict):
    """Number of tokens by piece of text: 1 for whole tokens; other pieces are merged when asked for."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, whole: set[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.room = model, len(whole) + KEPT_PIECES

    def __missing__(self, piece: str) -> int:
        count = len(self.model.encode(piece[1:])) if piece != SPACE else len(self.model.encode("a ")) - len(self.model.encode("a"))
        if len(piece) <= KEPT_CHARS and len(self) < self.room:
            self[piece] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(self[piece.group()] for piece in PIECE.finditer(SPACE + text.replace(" ", SPACE)))


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``documents``.

    No begin, end or other token is added, and special strings in a text are ordinary text. A null or empty
    text has no bytes and no tokens. Repeated rows and null ids are counted like others; other columns are
    ignored. The model file is read once, on the driver, and sent to the tasks."""
    with open(model_file, "rb") as file:
        content = file.read()
    whole = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=content))
    shared = documents.sparkSession.sparkContext.broadcast((content, whole))
    counts = []  # one for each Python worker, made by its first batch

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        if not counts:
            model, known = shared.value
            counts.append(PieceCounts(sentencepiece.SentencePieceProcessor(model_proto=model), known))
        return pa.array([counts[0].of_text(text.as_py()) for text in texts], pa.int64())

    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                            tokens(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. The model is by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file)
