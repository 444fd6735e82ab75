"""Finding benchmark passages in training documents, by phrase search in a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ledgerleaf.llm.columns import document_key, named, unique_column_name, text_of
from ledgerleaf.llm.phrase_index import (
    PARQUET_OPTIONS,
    build_index,
    get_document_lengths,
    find_phrases,
    tokenize_words,
)
from ledgerleaf.workspace import materialize

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Every run of ``window`` ``words`` in the ``text`` of each ``item_id``.

    A shorter item is one window, and an item without words has none.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", tokenize_words(text_of("text")).alias("words"))
    firsts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.withColumn("first", explode(when(size("words") > 0, firsts)))
        .withColumn("words", F.slice("words", "first", window))
        .drop("first")
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How much of each row of ``docs`` lies in occurrences of benchmark windows.

    The result has the id, ``n_words``, the number of words that are hit (``n_hit``), the sorted
    ``item_ids`` of the windows, and ``contaminated``. A ``slop`` lets an occurrence hold that many
    inserted words.

    Null texts have no words, and texts of any length are searched whole. Rows with a null or
    repeated id each get the result of their own text. An item with a null id hits words but is not
    listed; a repeated one is listed once. Other columns are ignored. Without items nothing is
    hit, and without documents the result is empty.
    """
    index, matches = _find_benchmark_matches(
        docs, benchmark, window, slop, id_col, text_col
    )
    hits = matches.groupBy("doc_id").agg(
        _span_union_length(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        get_document_lengths(index)
        .join(materialize(hits), "doc_id", "left")
        .select(
            col("doc_id.id").alias(id_col),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``contamination`` finds no hit."""
    _, matches = _find_benchmark_matches(
        docs, benchmark, window, slop, id_col, text_col
    )
    key = unique_column_name(docs, "key")
    # Written first, the keys are broadcast if they are few, and the texts are then not shuffled.
    contaminated = materialize(matches.select(col("doc_id").alias(key)).distinct())
    return docs.join(
        contaminated, document_key(id_col, text_col) == col(key), "left_anti"
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """The stored index and the matches in it, both by ``document_key``."""
    windows = build_benchmark_windows(benchmark, window)
    key = document_key(id_col, text_col).alias("doc_id")
    text = named(text_col).alias("text")
    index = materialize(build_index(docs.select(key, text)), options=PARQUET_OPTIONS)
    return index, find_phrases(index, windows, slop, merge_overlaps=True)


def _span_union_length(sorted_spans: Column) -> Column:
    """The size of the union of spans."""

    def add(state: Column, span: Column) -> Column:
        reach = greatest(state["reach"], span["end"])
        gained = reach - greatest(state["reach"], span["start"])
        return struct((state["size"] + gained).alias("size"), reach.alias("reach"))

    return aggregate(sorted_spans, expr("named_struct('size', 0L, 'reach', 0L)"), add)[
        "size"
    ]
