"""Token counts against the encoder itself. All texts are made up."""

import os
import random

import pytest
import sentencepiece

from bloomcart.llm.token_counts import count_tokens, whole_tokens

PARTS = ["the", "The", "ing", " ", "  ", "\n", "\t", "▁", "é", "\U0001f600", "\x00", "123", "<s>", "</s>", "<0x41>", "zqxj", "ß", " ", "漢", "."]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_encoder(spark, model_file):
    rng, model = random.Random(4), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(2000)]
    texts += ["", None, " ", "   ", "a ", " a", "x" * 100_000, "word " * 5000, " " * 1000]
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(None, "a b", 1), (0, texts[0], 1)],
                                  "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r for r in count_tokens(table, model_file).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 4096), text
    assert found[None].n_tokens == 2
    assert count_tokens(table, model_file).count() == len(texts) + 2
    assert count_tokens(table.limit(0), model_file).collect() == []


def test_whole_tokens_are_proved_one_by_one(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    whole = whole_tokens(model)
    assert {"▁the", "▁", "▁▁"} <= whole and all(len(model.encode(w[1:])) == 1 for w in whole - {"▁"})


def test_a_vocabulary_that_spans_words_is_refused(model_file):
    class Spanning:
        """Made-up model with one token of two words."""
        def vocab_size(self):
            return 1

        def id_to_piece(self, i):
            return "▁of▁the"

    with pytest.raises(ValueError, match="several words"):
        whole_tokens(Spanning())
