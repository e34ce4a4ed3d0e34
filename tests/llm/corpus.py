"""Small test corpora. All texts, including any credentials in them, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.sources.local import local_table
from tests.helpers import database

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

SYLLABLES = {
    "aa": "ta ki mo lu ne sa ri po".split(),
    "bb": "sch örn güt bra cht eiß würz dä".split(),
}
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id node root count salt fields row_key place cuts trimmed redacted original edited group words key "
    "score lang_pred fingerprint component_id kept n_removed_chars removed_spans length start offset piece tokens"
).split()


def generate_text(seed: int, n_sentences: int = 12, lang: str = "aa") -> str:
    """Generate random eight-word sentences unique to the seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(
        " ".join(generate_word() for _ in range(8)).capitalize() + "."
        for _ in range(n_sentences)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "Jiffy",
    "12 345 !?",
    "  Two  spaces,\tTABS\r\nand\n\n\nlines\nand\n \n \nlines ",
    "ΟΔΟΣ İstanbul ǅ ß É e\u0301 ﬁ ½ ｆｕｌｌ a\u00a0b c\u2028d e\u0085f g\x1ch \x00 \ufeff ▁mark▁",
    "日本語の文。もう一つ！ 😀👩\u200d👩\u200d👧 \U0010ffff",
    "it's IT'S don't'll <|endoftext|> x<|startoftext|>y <s> </s> <unk> <0x41> a1b22 a.b,c",
    "a b c a b c a b c a b | # $ <>",
    "x" * 5_000,
    "." * 5_000,
    generate_text(1, 6_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Build normal documents plus nulls in each column, unusual and very long texts, and duplicate texts and rows."""
    rows = [
        (100 + n, generate_text(100 + n, lang=lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (200, *rows[1][1:]), (None, generate_text(2), "aa", "web")]
    rows += [
        (
            201,
            f"{generate_text(3)} {generate_text(102, 5)} {generate_text(4)}",
            "aa",
            "web",
        )
    ]
    rows += [
        (
            202,
            f"{generate_text(5)} password=hunter2hunter2 {generate_text(6)}",
            "aa",
            "web",
        )
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def write_tables(data_dir, documents, labels, embeddings) -> str:
    """Write the given rows as Parquet tables and return the directory path."""
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
        "embeddings": (embeddings, EMBEDDING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_document_texts(data_dir: str) -> list[tuple]:
    """Read each document's ID and text without Spark, replacing null text with an empty string."""
    return (
        database(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return local_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
