"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read
back, so executor loss only reruns tasks in the current stage. All stages except the last return the
``documents`` schema. Extra input columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2

from ledgerleaf.llm import bpe
from ledgerleaf.llm.decontamination import decontaminate
from ledgerleaf.llm.language import fit_language_filters, identify_languages
from ledgerleaf.llm.pii import redact_personal_data
from ledgerleaf.llm.simhash import drop_near_duplicates
from ledgerleaf.llm.tables import (
    BPE_FILE,
    DOCUMENT_COLUMNS,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)
from ledgerleaf.workspace import resolve_output_folder, scratch_scope

# Text that mixes two known languages still scores about 0.5; unknown scripts score near zero.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no labelled language.

    The model is trained on the labelled input documents, but unlabelled ones can also pass the
    filter. If no documents are labelled, only those without letters are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_filters(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and a SHA-256 digest of the decoded text.

    Training jobs can use the digest to verify their copy of the tokenizer. Null text has no ids.
    """
    tokenizer = bpe.BpeTokenizer.from_file(tokenizer_path(BPE_FILE))
    passthrough_cols = [name for name in DOCUMENT_COLUMNS if name != "text"]
    encoded_df = bpe.encode(docs, tokenizer, keep=passthrough_cols, round_trip=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is saved in ``out_dir`` under the stage name. That path must not exist yet.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}.parquet")
        docs = read_corpus_table(spark, out_dir, name)
    return docs
