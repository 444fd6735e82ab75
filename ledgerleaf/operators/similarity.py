"""Similarity self-join that finds all text pairs within edit distance 2 without a cross join.

Each text generates signatures that serve as blocking keys: similar texts always share one, while
dissimilar texts rarely do. Comparing only texts that share a signature gives an exact result.

Long texts that mostly match, such as company names with a common prefix, produce oversized blocks.
Instead of being paired, they are blocked again on ``rest``, the part the signature excluded.
"""

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from ledgerleaf.session import task_count
from ledgerleaf.workspace import materialize, materialize_with_metrics

MAX_EDITS = 2

# A block is oversized if more than this many long texts share its signature.
MAX_SHARING = 64

_MAX_SHORT_TEXT_LENGTH = 48
_SEGMENT_COUNT = 6
# Possible length changes of the two edited segments in the longer text of a similar pair.
_SEGMENT_LENGTH_DELTAS = [
    (0, 0),
    (1, -1),
    (-1, 1),
    (1, 0),
    (0, 1),
    (1, 1),
    (2, 0),
    (0, 2),
]


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Return similar pairs ``text_a`` < ``text_b`` with their ``edit_distance``.

    Values in the input ``text`` column must be unique.
    """
    return (
        generate_candidate_pairs(texts)
        .withColumn("edit_distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return candidates ``text_a`` < ``text_b`` that include every similar pair at least once."""
    df = texts.select(
        "text", lit(0).cast("long").alias("shared"), col("text").alias("rest")
    )
    length, candidate_dfs = F.length("rest"), []
    while True:
        # Signatures expand the row count about 100x, so repartition even small inputs.
        df = df.repartition(task_count(texts.sparkSession))
        # The short and long length ranges overlap, so a similar pair always falls within one.
        short_signatures = _deletion_signatures(
            df.filter(length <= _MAX_SHORT_TEXT_LENGTH)
        )
        candidate_dfs.append(
            _join_on_signature(short_signatures, short_signatures).filter(
                col("a") < col("b")
            )
        )

        long_texts = df.filter(length > _MAX_SHORT_TEXT_LENGTH - MAX_EDITS)
        index_df, probe_df = (
            _segment_signatures(long_texts, deltas)
            for deltas in ([(0, 0)], _SEGMENT_LENGTH_DELTAS)
        )
        block_sizes = (
            index_df.groupBy("signature").count().filter(col("count") > MAX_SHARING)
        )
        oversized_blocks, metrics = materialize_with_metrics(
            block_sizes, crowded=count("*")
        )
        pairs = _join_on_signature(
            index_df.join(oversized_blocks, "signature", "left_anti"), probe_df
        )
        ordered_pairs = pairs.filter("a <> b").select(
            least("a", "b"), greatest("a", "b")
        )
        candidate_dfs.append(ordered_pairs.distinct())
        if not metrics["crowded"]:
            return reduce(DataFrame.union, candidate_dfs).toDF("text_a", "text_b")
        remaining_df = probe_df.join(oversized_blocks, "signature", "left_semi")
        df = materialize(
            remaining_df.withColumnRenamed("signature", "shared").distinct()
        )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return text pairs ``a`` and ``b``, with one row per shared signature."""
    # Spark estimates an exploded table's size from its input and would broadcast it, so force a
    # sort-merge join.
    left = left.selectExpr("text AS a", "signature").hint("merge")
    return left.join(right.selectExpr("text AS b", "signature"), "signature").select(
        "a", "b"
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by hashing each variant of a text with up to two characters deleted.

    Texts that share a signature are at most four edits apart, so blocks stay small regardless of
    input size. The number of signatures is quadratic in the text length.
    """
    past_end_pos = F.length("rest") + 1
    first_pos = col("first")
    variant = overlay(overlay("rest", lit(""), "second", 1), lit(""), first_pos, 1)
    return (
        texts.withColumn("first", explode(sequence(lit(1), past_end_pos)))
        .withColumn(
            "second",
            explode(sequence(first_pos + 1, greatest(first_pos + 1, past_end_pos))),
        )
        .select("text", xxhash64("shared", variant).alias("signature"))
    )


def _segment_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate a fixed number of signatures per text by removing two of its six segments.

    Two edits affect at most two segments of the shorter text in a pair. The longer text tries each
    of the possible ``length_deltas`` for those segments. The two segments become the new ``rest``.
    """
    variants_sql = ", ".join(
        str(segments + deltas)
        for segments in combinations(range(_SEGMENT_COUNT), 2)
        for deltas in length_deltas
    )
    variants = texts.selectExpr(
        "*",
        f"inline(array({variants_sql})) AS (first, second, first_growth, second_growth)",
    )
    first = col("first")
    second = col("second")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    shorter_length = F.length("rest") - total_delta

    def get_offset(segment: Column, delta: Column | int) -> Column:
        return floor(segment * shorter_length / _SEGMENT_COUNT).cast("int") + delta

    offsets = [
        get_offset(first, 0),
        get_offset(first + 1, first_delta),
        get_offset(second, first_delta),
        get_offset(second + 1, total_delta),
    ]
    bounds = pairwise([lit(0), *offsets, F.length("rest")])
    substrings = [substring("rest", start + 1, end - start) for start, end in bounds]
    signature = xxhash64("shared", shorter_length, first, second, *substrings[::2])
    return variants.select(
        "text", signature.alias("signature"), concat(*substrings[1::2]).alias("rest")
    )
