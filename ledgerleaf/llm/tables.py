"""Inputs for the corpus jobs: Parquet tables in one directory and tokenizer files in another."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerleaf.operators.skew import repartition_scan
from ledgerleaf.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``benchmark`` or ``conversations`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has only a few files."""
    return repartition_scan(read_corpus_table(spark, folder, "documents"))


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
