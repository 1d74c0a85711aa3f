import struct

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from newstide.llm import pieces
from newstide.llm.pieces import SentencePieceTokenizer
from newstide.llm.queries import TOKENIZER_MODEL
from tests.comparison import assert_rows_equal
from tests.frames import evaluate_expression
from tests.llm.corpora import (
    BLANK_TEXTS,
    TOKENIZER_MODEL_PATH,
    ProseGenerator,
    create_documents_df,
)


def test_encode_and_decode_match_sentencepiece(spark, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNKS_PER_SHARD", 2000)
    prose = ProseGenerator(6)
    reference = SentencePieceProcessor(model_file=str(TOKENIZER_MODEL_PATH))
    fragments = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\0",
        "the",
        "é",
        "é",
        "中文",
        "🙂",
        "<s>",
        "1",
        "{",
        "…",
    ]
    texts = [
        *("".join(prose.chance.choices(fragments, k=n % 30)) for n in range(600)),
        prose.sentences(40_000),
        "x" * 20_000,
        *BLANK_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    tokenizer = SentencePieceTokenizer(TOKENIZER_MODEL)
    encoded_df = tokenizer.encode(
        create_documents_df(spark, rows), carried=["doc_id", "row"]
    )
    expected = [
        (doc_id, reference.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("text", tokenizer.decode("ids")),
        [(doc_id, "row", ids, reference.decode(ids)) for doc_id, ids in expected],
    )
    assert_rows_equal(
        tokenizer.encode(
            create_documents_df(spark, rows), as_bytes=True, with_decoded=True
        ),
        [
            (doc_id, struct.pack(f"<{len(ids)}I", *ids), reference.decode(ids))
            for doc_id, ids in expected
        ],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_and_empty_texts(spark, texts):
    encoded_df = SentencePieceTokenizer(str(TOKENIZER_MODEL_PATH)).encode(
        create_documents_df(spark, enumerate(texts)), begin_and_end=False
    )
    assert_rows_equal(encoded_df, [(doc_id, []) for doc_id in range(len(texts))])


def test_invalid_token_ids_decode_to_null(spark):
    decoded_col = SentencePieceTokenizer(TOKENIZER_MODEL).decode(col("value"))
    token_id_lists = [None, [1, None], [-1], [32_000], [], [1, 2]]
    assert evaluate_expression(spark, decoded_col, token_id_lists, "array<int>") == [
        None,
        None,
        None,
        None,
        "",
        "",
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(tmp_path):
    # Append a synthetic piece to the serialised model's vocabulary.
    piece = "of▁the".encode()
    (tmp_path / "crossing.model").write_bytes(
        TOKENIZER_MODEL_PATH.read_bytes()
        + bytes([10, len(piece) + 2, 10, len(piece)])
        + piece
    )
    with pytest.raises(ValueError, match="crosses a word boundary"):
        SentencePieceTokenizer("crossing.model", str(tmp_path))
