import collections
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_document_rows,
)
from tests.support import get_test_data_dir, make_df, get_query_plan
from tradetally.llm.packing import SequenceLimits, pack_examples, place_pieces
from tradetally.llm.queries import packed_sequences
from tradetally.llm.tables import get_tokenizer_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def make_reference_encoder(name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(pieces, group_col, offset_col):
    """Group pieces by sequence or document in offset order, asserting they are non-empty and contiguous from 0."""
    grouped = collections.defaultdict(list)
    next_offsets = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == next_offsets[piece[group_col]] and piece.length > 0
        next_offsets[piece[group_col]] += piece.length
        grouped[piece[group_col]].append(piece)
    return grouped


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_selects_prompt_heavy_example_when_loss_token_budget_is_low():
    placements = place_pieces(
        np.array([50, 50, 50, 50]),
        np.array([0, 0, 45, 45]),
        SequenceLimits(100, 4, 55),
        None,
    )
    assert [(example, sequence) for example, *_, sequence, _ in placements] == [
        (0, 0),
        (2, 0),
        (1, 1),
        (3, 1),
    ]


def test_dot_product_heuristic_prefers_remaining_capacity_fit_over_length():
    placements = place_pieces(
        np.array([60, 40, 38]), np.array([0, 39, 0]), SequenceLimits(100, 4, 100), None
    )
    assert [example for example, *_ in placements] == [0, 2, 1]


@pytest.mark.parametrize("min_cut", [None, 4])
def test_instruction_data_respects_token_segment_and_loss_limits(spark, min_cut):
    # Synthetic prompts and answers.
    sizes = np.random.default_rng(1).geometric([0.08, 0.15], size=(400, 2))
    rows = [
        (n, " ask" * prompt_len or None, " yes" * answer_len)
        for n, (prompt_len, answer_len) in enumerate(sizes - 1)
    ]
    examples = make_df(
        spark, "doc_id long, question string, text string", rows
    ).repartition(2, "doc_id")
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    encode = make_reference_encoder()

    pieces = pack_examples(
        examples,
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        50256,
        limits,
        "question",
        min_cut,
    ).collect()

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    by_example = group_contiguous_pieces(pieces, "doc_id", "start")
    usage = np.array(
        [
            np.sum([(p.length, 1, p.loss_tokens) for p in parts], axis=0)
            for parts in sequences.values()
        ]
    )
    assert (usage.max(axis=0) == limits).all()
    assert (usage.mean(axis=0) / limits).max() > 0.8
    for doc_id, question, answer in rows:
        parts, loss_token_ids = by_example[doc_id], [*encode(answer), 50256]
        assert concat_token_ids(parts) == encode(question) + loss_token_ids
        assert sum(piece.loss_tokens for piece in parts) == len(loss_token_ids)
        assert (
            len(parts) == 1
            or min_cut
            or parts[0].doc_tokens > 64
            or len(loss_token_ids) > 24
        )


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_preserves_all_token_ids_for_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, "Some words,\n  again. " * 20_000, "a" * 30_000]
    encode = make_reference_encoder(name)
    pieces = pack_examples(
        make_documents_df(spark, enumerate(texts)), get_tokenizer_path(name), 1
    ).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert [concat_token_ids(by_document[n]) for n in range(len(texts))] == [
        [*encode(text), 1] for text in texts
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None)], []])
def test_packs_every_row_including_null_and_duplicate_ids(spark, rows):
    pieces = pack_examples(
        make_documents_df(spark, rows), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 1
    ).collect()
    group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert collections.Counter(piece.doc_id for piece in pieces) == collections.Counter(
        n for n, _ in rows
    )


def test_query_packs_with_low_padding_and_no_shuffle(spark):
    result = packed_sequences(spark, get_test_data_dir("sf0.01"))
    encode = make_reference_encoder()
    pieces = result.collect()
    lengths = [
        parts[-1].offset + parts[-1].length
        for parts in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_document_rows("sf0.01"):
        ids = np.array([*encode(text), 1], "<u4")
        assert (
            sum(piece.length for piece in by_document[doc_id])
            == by_document[doc_id][0].doc_tokens
            == len(ids)
        )
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length])
            for p in by_document[doc_id]
        )
    assert "Exchange" not in get_query_plan(result)


def test_packing_limits_arrow_batch_size(spark):
    docs = make_documents_df(
        spark, [(n, "word " * 20_000) for n in range(100)]
    ).coalesce(1)
    pack_examples(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 1)
    sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(row.size for row in sizes.collect()) < 4 << 20
