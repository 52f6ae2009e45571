"""Tests for toxicity classification, using made-up insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_words
from tests.support import assert_same_rows, get_test_data_dir, make_df, collect_tuples
from tradetally.llm import toxicity
from tradetally.llm.queries import toxicity_scores
from tradetally.llm.text_cnn import TextCnn

LABELS_SCHEMA = "doc_id long, toxic int"
VOCABULARY = random_words(random.Random(0), 300)


def random_text(seed, *extra_words):
    rng = random.Random(seed)
    words = [*rng.choices(VOCABULARY, k=30), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    labels = np.arange(200) % 4 == 0
    return TextCnn.fit(
        pa.array(
            [
                random_text(n, *["grobnik"] * bool(is_toxic))
                for n, is_toxic in enumerate(labels)
            ]
        ),
        labels,
        0.25,
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_test_data_dir("sf0.1")
    scored_pdf = toxicity_scores(spark, data_dir).toArrow().to_pandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )

    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    assert all(
        scored_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id]
    )
    for is_flagged in (held_out_pdf.predicted == 1, held_out_pdf.rejected):
        assert is_flagged[held_out_pdf.toxic == 1].mean() > 0.9
        assert is_flagged[held_out_pdf.toxic == 0].mean() < 0.01


def test_scores_are_independent_of_held_out_labels_and_language(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    for table, columns in {
        "labels": ["doc_id", flipped_label_expr],
        "documents": ["doc_id", "text", "'xx' AS lang"],
    }.items():
        modified_df = spark.read.parquet(f"{data_dir}/{table}.parquet").selectExpr(
            *columns
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(
        *(
            toxicity_scores(spark, path).select("doc_id", "score")
            for path in (data_dir, str(tmp_path))
        )
    )


def test_detects_single_insult_at_either_end_of_long_text(model):
    long_text = " ".join(random_text(seed) for seed in range(1000, 3000))
    clean_score, *toxic_scores = model.scores(
        pa.array([long_text, f"¡GROBNIK! {long_text}", f"{long_text} “grobnik”"])
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.9


def test_wide_filters_learn_word_order():
    labels = np.arange(600) % 2
    texts = pa.array(
        [
            f"{VOCABULARY[n % 7]} {'get lost' if is_toxic else 'lost get'} now"
            for n, is_toxic in enumerate(labels)
        ]
    )
    clean_score, toxic_score = TextCnn.fit(texts, labels, 0.5).scores(
        pa.array(["well lost get now", "well get lost now"])
    )
    assert clean_score < 0.5 < toxic_score


def test_calibrates_thresholds_per_language(spark):
    score_by_lang_and_label = {
        ("low", 0): 0.1,
        ("low", 1): 0.405,
        ("high", 0): 0.855,
        ("high", 1): 0.95,
        (None, 1): 1.0,
    }
    rows = list(enumerate(list(score_by_lang_and_label.items()) * 10))
    scores_df = make_df(
        spark,
        "doc_id long, lang string, score double",
        [(n, key[0], score) for n, (key, score) in rows],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, key[1]) for n, (key, _) in rows])
    assert_same_rows(
        toxicity.calibrate_thresholds(scores_df, labels_df),
        [("low", 0.4), ("high", 0.86), (None, 0.7)],
    )


def test_drops_only_toxic_rows_with_edge_case_ids_and_labels(spark):
    clean_rows = [*((n, random_text(n)) for n in range(150)), *make_edge_case_rows()]
    toxic_rows = [
        *((n, random_text(n, "grobnik")) for n in range(200, 250)),
        (None, "you grobnik"),
        (-5, "a grobnik"),
    ]
    labels = [
        *((n, 0) for n in range(120)),
        *((n, 1) for n in range(200, 240)),
        (200, 0),
        (None, 1),
        (130, None),
    ]
    filtered_df = toxicity.drop_toxic(
        make_documents_df(spark, clean_rows + toxic_rows),
        make_df(spark, LABELS_SCHEMA, [*labels, (9000, 0)]),
    )
    assert_same_rows(filtered_df, make_documents_df(spark, clean_rows))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9000, 0), (9004, 0)], 0.25)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scored_df = toxicity.classify(
        make_documents_df(spark, make_edge_case_rows()),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert collect_tuples(scored_df.select("score", "rejected")) == [
        (pytest.approx(score), False)
    ] * len(make_edge_case_rows())


def test_empty_input(spark):
    assert (
        toxicity.drop_toxic(
            make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
