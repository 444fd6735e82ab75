"""Jobs that apply one operator to a whole corpus and produce a per-document report.

Long results are reported as SHA-256 digests, so reports from different runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerleaf.llm import bpe, pii, secret_scan
from ledgerleaf.llm.decontamination import measure_contamination
from ledgerleaf.llm.language import fit_language_filters, identify_languages
from ledgerleaf.llm.sharding import write_shards
from ledgerleaf.llm.simhash import find_near_duplicates
from ledgerleaf.llm.tables import (
    BPE_FILE,
    SENTENCEPIECE_FILE,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)
from ledgerleaf.llm.token_counts import UnigramModel, count_tokens
from ledgerleaf.workspace import resolve_output_folder


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _counts_by_kind(kinds: Sequence[str]) -> list[Column]:
    return [
        size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in benchmark 10-grams, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's language. A third are ``held_out`` of training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the first document in its near-duplicate cluster."""
    hex_digits = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_digits
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to ``shards`` in ``out_dir`` and read back their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, f"{resolve_output_folder(spark, out_dir)}/shards", shards
    )
    return sharded.select("doc_id", "slot", "shard", "n_chars")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of the rule-based spans, and all spans."""
    rule_spans = concat(*(_filter_spans_by_kind([kind]) for kind in pii.RULE_KINDS))
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *_counts_by_kind(pii.RULE_KINDS),
        _sha256(_format_spans(rule_spans)).alias("base_sha256"),
        _format_spans(
            concat(rule_spans, _filter_spans_by_kind([pii.IDENTIFIER]))
        ).alias("spans"),
        *_counts_by_kind([pii.IDENTIFIER]),
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of its token IDs and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer, packed=True)
    hashed = encoded.withColumn("ids_sha256", _sha256("token_ids"))
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"]
    decoded = bpe.decode(hashed, tokenizer, keep=passthrough_cols)
    return decoded.select(*passthrough_cols, _sha256("decoded").alias("decoded_sha256"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule-based spans, and all spans.

    ``value_spans`` excludes the variable names in assignments; use it for redaction.
    """
    docs = read_documents(spark, data_dir)
    value_spans = transform(
        "spans", lambda span: span.withField("start", span["value_start"])
    )
    return secret_scan.find_secrets(docs, secret_scan.rank_words(docs)).select(
        "doc_id",
        *_counts_by_kind(secret_scan.RULE_KINDS),
        _sha256(_format_spans(_filter_spans_by_kind(secret_scan.RULE_KINDS))).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
        _format_spans(value_spans).alias("value_spans"),
        array_max("spans.bits").alias("max_guess_bits"),
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's unigram token count and log-probability."""
    model = UnigramModel.from_sentencepiece(
        tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), model)
