import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_document_rows
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    make_df,
    get_query_plan,
    collect_tuples,
)
from tradetally.llm import bpe
from tradetally.llm.queries import bpe_round_trip
from tradetally.llm.tables import get_tokenizer_path
from tradetally.llm.word_cache import SPLIT_PATTERN


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    ranks = bpe.read_ranks(get_tokenizer_path(vocabulary))
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x1f",
        "'",
        "s",
        "ll",
        "a",
        "A",
        "é",
        "7",
        ",",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += ["a" * size for size in (2, 3, 511, 512, 513, 20_001)] + [
        " " * 3000,
        "=" * 999,
        "word " * 250_000,
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=20_000)),
        " ".join(map(chr, range(1, 0x860))),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = make_documents_df(spark, rows).withColumn("ids", F.lit(0))

    encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text), (text or "").encode(), "row") for doc_id, text in rows
    ]
    for result in (
        bpe.decode(bpe.encode(docs, ranks), ranks),
        bpe.round_trip(docs, ranks),
    ):
        assert_same_rows(result.select("doc_id", "ids", "decoded", "row"), expected)


def test_query_hashes_every_document_without_shuffle(spark, ranks):
    encode = make_reference_encoder(ranks)
    result = bpe_round_trip(spark, get_test_data_dir("sf0.001"))
    expected = [
        (
            doc_id,
            len(encode(text)) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (encode(text), text.encode())
            ),
        )
        for doc_id, text in read_document_rows("sf0.001")
    ]
    assert_same_rows(result, expected)
    assert "Exchange" not in get_query_plan(result)
    assert get_query_plan(result).count("code_partition(") == 1


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_characters(
    spark, ranks
):
    ids = [
        np.array(values, "<u4").tobytes()
        for values in ([ranks[b"a"], 2**32 - 1], [ranks[b"\xc3"]])
    ]
    decoded = bpe.decode(
        make_df(spark, "ids binary", [(value,) for value in [*ids, None]]), ranks
    )
    assert collect_tuples(decoded.select("decoded")) == [(None,), (b"\xc3",), (b"",)]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranks):
    invalid_df = make_df(spark, "text binary", [(b"a\xffb",)]).select(
        F.col("text").cast("string")
    )
    assert bpe.encode(invalid_df, ranks).select(
        "ids"
    ).first().ids == make_reference_encoder(ranks)("a�b")


def test_empty_input(spark, ranks):
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), ranks), ranks).collect()
        == []
    )
