"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm import bpe, neighbours, pii, toxicity
from tradetally.llm.arrays import total_length
from tradetally.llm.line_dedup import remove_repeated_lines
from tradetally.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tradetally.llm.packing import pack_examples
from tradetally.llm.repeats import remove_repeats
from tradetally.llm.sharding import shard_evenly
from tradetally.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    get_tokenizer_path,
)
from tradetally.llm.word_cache import ID_TYPE
from tradetally.sinks.scratch import materialize

END_OF_DOCUMENT_ID = 1
# Split a document to fill any gap of at least this many tokens, which keeps padding below 1.6% of a sequence.
MIN_CUT_TOKENS = 32


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded text."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    ).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document text, removing repeated runs of three lines or 200 characters and lines seen ten times."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the context-free kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [recognizer.kind for recognizer in pii.CONTEXT_FREE_RECOGNIZERS]
    spans_df = read_documents(spark, data_dir).select(
        "doc_id", pii.find_pii_spans(F.col("text")).alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.array_max("found.score").alias("max_score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors_df = read_embeddings(spark, data_dir)
    return neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    sharded_df = shard_evenly(
        materialize(doc_stats_df), 8, F.col("text_hash"), F.col("size"), F.col("doc_id")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Run `pack_examples` with pre-training settings: 2,048 tokens, loss on all tokens, and document splitting."""
    return pack_examples(
        docs_df,
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        min_cut=MIN_CUT_TOKENS,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each tokenised document piece in packed sequences of at most 2,048 tokens."""
    pieces_df = pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a hash of the remaining text.

    `n_passage_bytes` counts the bytes in repeated passages of over 50 words, whether or not they are removed.
    """
    return remove_repeats(
        read_documents(spark, data_dir), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_length(F.col("passages")).alias("n_passage_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a third of the documents from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    scored_df = toxicity.classify(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~is_held_out),
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on 3-word shingles."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
    return groups_df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("doc_id", "component_id").alias("kept"),
    )
