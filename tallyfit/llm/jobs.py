"""Corpus processing jobs. Each job runs one operator with production settings on a full table in the data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tallyfit.concurrency import ensure_min_partitions
from tallyfit.llm.embedding_dedup import find_near_duplicate_vectors
from tallyfit.llm.language_id import LanguageModel
from tallyfit.llm.packing import BestFitPacker, assign_sequences
from tallyfit.llm.quality_model import QualityModel
from tallyfit.llm.quality_rules import (
    BASE_POLICY,
    rule_ablations,
    rule_ledger,
    apply_policy,
)
from tallyfit.llm.repeated_spans import remove_duplicate_spans
from tallyfit.llm.secret_model import SecretModel
from tallyfit.llm.secret_scan import (
    BASE_PATTERNS,
    LEARNED_KIND,
    rule_labelled_findings,
    with_secrets,
)
from tallyfit.llm.sentence_pieces import with_pieces
from tallyfit.llm.simhash import find_near_duplicate_texts
from tallyfit.llm.token_counts import with_token_counts, load_wordpiece_vocabulary
from tallyfit.llm.token_ids import tokenize_into_pieces
from tallyfit.sources.storage import Folder
from tallyfit.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKER = BestFitPacker(max_tokens=2048)
END_ID = 0
ARROW_BATCH_BYTES = 1_800_000

# Ordinal grades derived from the binary quality and toxic labels.
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)
# Keeping a bad document is treated as three times as costly as dropping a clean one.
MIN_CLEAN_PROBABILITY = 0.75


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (four-word shingles) are within a Hamming distance of four."""
    clusters = find_near_duplicate_texts(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans from each document, keeping the first occurrence in the corpus."""
    return remove_duplicate_spans(_read_documents(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as junk (0), toxic prose (1) or clean prose (2), and keep those likely to be clean."""
    docs = _read_documents(spark, data_dir)
    model = QualityModel.fit(
        docs, labels_to_grades(read_table(spark, data_dir, "labels"))
    )
    return model.with_grades(
        docs, CLEAN_PROSE, min_probability=MIN_CLEAN_PROBABILITY
    ).drop("text")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the ids, decoded text and spans."""
    encoded = with_pieces(
        _read_documents(spark, data_dir),
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("starts", "ends").alias("spans_hash"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-document rule ledger and per-rule ablations, then apply the current quality policy."""
    output_folder = Folder.at(spark, output_dir)
    ledger = output_folder.write(
        "rule_ledger", rule_ledger(read_table(spark, data_dir, "documents"))
    )
    output_folder.write("rule_ablations", rule_ablations(ledger))
    return apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        BASE_POLICY.rejects().alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to sequences of at most 2,048 tokens, with a checksum of each piece's token ids."""
    return assign_sequences(
        tokenize_with_checksums(_read_documents(spark, data_dir), tokenizer_dir).drop(
            "tokens"
        ),
        PACKER,
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the greedy WordPiece tokens, words and unknown words in each document."""
    vocabulary = load_wordpiece_vocabulary(
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return with_token_counts(_read_documents(spark, data_dir), vocabulary).drop("text")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, and keep the first of each cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label_col="label"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier with a 20% holdout, then predict the language of every document."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.with_languages(docs).select("doc_id", "held_out", "lang_pred", "score")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end``, with counts and a hash of the base pattern findings."""
    docs = _read_documents(spark, data_dir)
    scanned = with_secrets(docs, SecretModel.fit(rule_labelled_findings(docs)))

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_findings = F.filter("secrets", lambda secret: secret.kind != LEARNED_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


JOBS = (
    simhash_near_dedup,
    substring_dedup,
    quality_classifier,
    sentencepiece_round_trip,
    quality_rules,
    best_fit_packing,
    token_counts,
    embedding_near_dedup,
    language_id,
    secret_scan,
)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map each document's labels to an ordinal ``grade``, or null if a required label is missing."""
    quality, toxic = col("quality"), col("toxic")
    prose_grade = when(toxic == 1, TOXIC_PROSE).when(toxic == 0, CLEAN_PROSE)
    return labels.select(
        "doc_id",
        when(quality == 0, JUNK).when(quality == 1, prose_grade).alias("grade"),
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces sized for ``PACKER`` and add a CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKER.max_tokens,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("tokens"))


def prepare_for_arrow_udf(docs: DataFrame) -> DataFrame:
    """Repartition to use idle cores, and limit the Arrow batch size unless the session already sets it.

    The JVM holds several off-heap copies of each batch, so Spark's default size can exhaust a small executor's memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = docs.sparkSession.conf
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, ARROW_BATCH_BYTES)
    return ensure_min_partitions(docs)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return prepare_for_arrow_udf(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
