"""End-to-end corpus pipeline tests. All toxic terms and addresses are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_words
from tests.support import make_df, collect_tuples
from tradetally.llm.tables import get_tokenizer_path

VOCABULARY = random_words(random.Random(0), 300)
FOOTER = "first footer line\nsecond footer line\nthird footer line"


def random_text(seed, count=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


def write_corpus_tables(spark, data_dir, rows, labels):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {n: random_text(n) for n in range(100)} | {
        100: f"{random_text(100)}\n{FOOTER}",
        101: None,
        102: "",
    }
    toxic = {n: f"{random_text(n)} grobnik" for n in range(200, 240)}
    dirty = {
        300: f"{random_text(300)}\n{FOOTER}",
        301: FOOTER,
        302: f"{random_text(5)} more",
        303: f"{random_text(303)} a@b.example",
    }
    labels = [*((n, 0) for n in range(80)), *((n, 1) for n in range(200, 230))]
    data_dir = write_corpus_tables(
        spark, tmp_path, (clean | toxic | dirty).items(), labels
    )
    after_line_dedup = {300: random_text(300), 302: dirty[302], 303: dirty[303]}
    after_pii = {300: random_text(300), 303: f"{random_text(303)} <EMAIL>"}
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")

    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [dirty, after_line_dedup, after_pii | {303: dirty[303]}, after_pii],
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == original.schema
        assert (
            dict(collect_tuples(docs.select("doc_id", "text"))) == clean | expected
        ), name
        assert docs.filter("n_chars <> length(text)").isEmpty()

    decode = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json"))).decode
    token_ids = dict.fromkeys(clean | after_pii, b"")
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids[piece.doc_id] += piece.ids
    decoded = {
        doc_id: decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_ids.items()
    }
    assert decoded == {
        doc_id: text or "" for doc_id, text in (clean | after_pii).items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_handles_edge_case_rows_without_labels(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, rows, [])
    ).count() == len(set(rows))
