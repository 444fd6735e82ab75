"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
CONVERSATIONS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words",
    "12 345 !!!",
    "nul\0inside \x1c\x85\xa0\u2028 spaces",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße \u212a",
    "\ufeff🎁 漢字のテキスト 🎁",
    "x" * 3000,
    "again and " * 20_000,
]

# Column names used internally by the operators.
CONFLICTING_COLUMN_NAMES = [
    *"key _key rank id spans mentions value kind start end score lang_pred fingerprint".split(),
    *"root node slot shard signature n_tokens token_ids decoded n_words item_id count".split(),
    *"tokens position opening section turns _0 _slice".split(),
    "odd.name",
]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def table(rows, schema):
    """Convert tuples to an Arrow table, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema)).coalesce(2)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts))


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder, **tables):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "conversations": CONVERSATIONS_SCHEMA,
    }
    for name, rows in tables.items():
        pq.write_table(table(rows, schemas[name]), folder / f"{name}.parquet")
    return str(folder)


def read_document_texts(folder):
    """Read the documents table in ``folder`` as a mapping from document ID to text."""
    columns = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def generate_text(
    seed,
    num_words=60,
    syllables=("the", "an", "er", "ing", "st", "ou", "ly", "wh", "ed", "on"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
