"""Fixtures for the corpus operators."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from lakewarden.llm import corpus
from lakewarden.llm.tasks import resolve_vocabulary_path


@pytest.fixture(scope="module")
def counts_of():
    """Return a function giving a text's (unigram, SentencePiece) token counts, both using the model's vocabulary."""
    encoder = SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    pieces = [
        (encoder.id_to_piece(piece_id), encoder.get_score(piece_id))
        for piece_id in range(len(encoder))
    ]
    unigram = Tokenizer(
        Unigram([piece for piece in pieces if piece[0] not in ("<s>", "</s>")], 0, True)
    )
    return lambda text: (
        len(unigram.encode(encoder.normalize(text or "")).ids),
        len(encoder.encode(text or "")),
    )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large inputs."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
