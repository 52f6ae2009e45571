"""I-Match document fingerprints with randomised lexicons, using only built-in Spark functions.

The lexicon contains the terms that are neither common nor rare. A text's signature is the hash of its sorted distinct
lexicon terms (Chowdhury et al., 2002). Changing one term changes that hash, so additional hashes are computed over
random subsets of the lexicon (Kolcz, Chowdhury and Alspector, 2004). The subsets are grouped into *families*, in which
each subset is a random half of the previous one. Large subsets tolerate only small edits, while small subsets tolerate
large edits of long texts.

A large group of duplicates inflates the document frequency of its own terms. The lexicon therefore includes terms found
in up to just over a third of all documents. More frequent terms form a secondary lexicon, used for texts with few
other terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.llm.arrays import let
from tradetally.operators.joins import broadcast_if_small
from tradetally.sinks.scratch import ScratchSpace

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CODE_BITS = 32
_SUBSET_HASH_BITS = 24


@dataclass(frozen=True)
class Lexicon:
    """The primary and secondary I-Match lexicons.

    `terms` holds each term's 64-bit hash as `term`, and the 32-bit `code` used for sorting and sampling.
    `common` is the secondary lexicon, with the same schema, and `size` is their combined row count.
    """

    terms: DataFrame
    common: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 7.0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over all rows of `docs` is between `min_idf` and `max_idf`.

    IDF is ln(documents / documents with the term). The defaults cover document frequencies of about 0.1% to 37%, which
    allows for a duplicate group in a third of the rows plus 5% of the remaining rows. More frequent terms form the
    secondary lexicon. Terms are lowercased runs of letters, marks and digits. Duplicate rows are counted separately,
    null texts count as documents without terms, and empty input produces an empty lexicon.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    occurrences = docs.select(F.explode(_distinct_terms(F.col("text"))).alias("word"))
    doc_frequencies = (
        occurrences.groupBy(F.xxhash64("word").alias("term"))
        .count()
        .filter(idf <= max_idf)
    )
    code = F.shiftright("term", 64 - _CODE_BITS).cast("int")
    terms = doc_frequencies.select(
        "term", code.alias("code"), (idf < min_idf).alias("is_common")
    )
    terms, size = ScratchSpace.until_exit(docs.sparkSession).keep_counted(terms)
    return Lexicon(
        terms.filter("NOT is_common").drop("is_common"),
        terms.filter("is_common").drop("is_common"),
        size,
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    num_families: int = 12,
    num_levels: int = 14,
    min_terms: int = 3,
    common_ratio: float = 4.0,
) -> DataFrame:
    """Return `keys` and a `fingerprint` for each distinct combination of keys and text. Other columns are ignored.

    A fingerprint is the signature followed by one slash-separated part per family, holding the hashes of the subsets
    in which the text has a term. With fewer than `min_terms` lexicon terms, the signature falls back to the full text
    hash so that unrelated short texts do not collide. Texts are never truncated, null texts are treated as empty, and
    null keys are treated as ordinary values. Duplicate rows collapse to one row without affecting the fingerprint.
    Empty input produces empty output.

    A text's common terms count as lexicon terms if their number is at least `common_ratio` times the larger of its
    primary term count and `min_terms`. This keeps near-duplicates similar even when they make up most of the corpus.
    """
    text = F.coalesce("text", F.lit(""))
    group_cols = [*(f"key_{index}" for index in range(len(keys))), "text_hash"]
    texts = docs.select(*keys, F.xxhash64(text), text).toDF(*group_cols, "text")
    words = texts.select(
        *group_cols,
        F.posexplode_outer(_distinct_terms(F.col("text"))).alias("place", "word"),
    )
    all_terms = lexicon.terms.unionByName(
        lexicon.common.withColumnRenamed("code", "common"), allowMissingColumns=True
    )
    mostly_common = F.size("common") >= common_ratio * F.greatest(
        F.size("banded"), F.lit(min_terms)
    )
    doc_codes = (
        words.withColumn("term", F.xxhash64("word"))
        .join(broadcast_if_small(all_terms, lexicon.size), "term", "left")
        # Always keep each text's first row so that texts without lexicon terms still appear in the aggregation.
        .filter(
            F.coalesce("code", "common").isNotNull()
            | (F.coalesce("place", F.lit(0)) == 0)
        )
        .groupBy(*group_cols)
        .agg(
            F.collect_set("code").alias("banded"),
            F.collect_set("common").alias("common"),
        )
        .withColumn(
            "codes",
            F.when(mostly_common, F.array_union("banded", "common")).otherwise(
                F.col("banded")
            ),
        )
        .withColumn("codes", F.sort_array("codes"))
    )

    signature = F.when(F.size("codes") >= min_terms, F.xxhash64("codes")).otherwise(
        F.col("text_hash")
    )
    parts = F.transform(
        F.sequence(F.lit(1), F.lit(num_families)),
        lambda family: _family_hashes(family, num_levels),
    )
    fingerprint = F.lower(F.concat_ws("/", F.hex(signature), parts))
    return doc_codes.select(*group_cols[:-1], fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching parts: equal signatures, and families with at least one equal subset hash.

    The result is 1 for equal fingerprints, and otherwise slightly below the Jaccard similarity of the lexicon terms.
    """

    def parts_match(a: Column, b: Column) -> Column:
        return F.when(
            (a != "") | (b != ""), F.arrays_overlap(F.split(a, ":"), F.split(b, ":"))
        )

    matches = F.array_compact(
        F.zip_with(F.split(left, "/"), F.split(right, "/"), parts_match)
    )
    return let(
        matches,
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.array_size(flags),
    )


def _family_hashes(family: Column, num_levels: int) -> Column:
    def append_half_sample(subsets: Column, level: Column) -> Column:
        sample = F.filter(
            F.element_at(subsets, -1), lambda code: F.hash(code, family, level) >= 0
        )
        return F.concat(subsets, F.array(sample))

    def hash_subset(codes: Column, level: Column) -> Column:
        hex_digits = F.hex(
            F.shiftrightunsigned(
                F.hash(family, level, codes), _CODE_BITS - _SUBSET_HASH_BITS
            )
        )
        return F.when((level > 0) & (F.size(codes) > 0), hex_digits)

    subsets = F.aggregate(
        F.sequence(F.lit(1), F.lit(num_levels)), F.array("codes"), append_half_sample
    )
    return F.array_join(F.transform(subsets, hash_subset), ":")


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))
