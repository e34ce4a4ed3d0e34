"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are written to Parquet and read back, so losing an
executor recomputes at most the current stage, and every stage's output can be inspected. All stages except the last
preserve their input columns, updating ``n_chars`` where the text changed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from tallyfit.llm.jobs import PACKER, tokenize_with_checksums, prepare_for_arrow_udf
from tallyfit.llm.language_id import LanguageModel
from tallyfit.llm.packing import assign_sequences
from tallyfit.llm.repeated_spans import remove_duplicate_spans
from tallyfit.llm.secret_model import SecretModel
from tallyfit.llm.secret_scan import rule_labelled_findings, with_secrets_redacted
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with a low language score.

    Texts that are null or contain no letters are always dropped. If no document is labelled, that is the only filter.
    """
    docs = prepare_for_arrow_udf(docs)
    model = LanguageModel.fit(docs)
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _restore_original_rows(
        model.with_languages(_wrap_original_rows(docs)).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Repeated rows are kept once."""
    return drop_near_duplicates(
        prepare_for_arrow_udf(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence, and drop documents that become blank as a result."""
    deduplicated_df = remove_duplicate_spans(
        _wrap_original_rows(prepare_for_arrow_udf(docs))
    )
    return _restore_original_rows(
        deduplicated_df.filter((col("n_removed_chars") == 0) | col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders. No rows are dropped, and documents without secrets are unchanged."""
    docs = prepare_for_arrow_udf(docs)
    model = SecretModel.fit(rule_labelled_findings(docs))
    return _restore_original_rows(
        with_secrets_redacted(_wrap_original_rows(docs), model)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence and its token ids in ``tokens``."""
    packed_df = assign_sequences(
        tokenize_with_checksums(prepare_for_arrow_udf(docs)), PACKER
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result under the stage's name."""
    out = Folder.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = out.write(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_original_rows(docs: DataFrame) -> DataFrame:
    """Copy each row into an ``original`` struct, with its text hashed, so operators cannot overwrite its columns."""
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("original"))
    return wrapped_df.withColumn(
        "original", col("original").withField("text", xxhash64("text"))
    )


def _restore_original_rows(wrapped_df: DataFrame) -> DataFrame:
    """Unpack the ``original`` struct with the current text, updating ``n_chars`` where the text changed."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in wrapped_df.schema["original"].dataType.names:
        is_unchanged = xxhash64("text") == col("original.text")
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("original.n_chars")).otherwise(length("text")),
        )
    return wrapped_df.select(row.alias("edited")).select("edited.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    folders = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(),
        folders.data,
        folders.output,
    )
