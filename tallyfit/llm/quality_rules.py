"""Rule-based quality filtering using only Spark SQL functions.

Texts are scanned once to build a ledger: a narrow table of metrics and a bitmask of failed rules. Filter decisions for
any policy version, and each rule's contribution to them, are derived from the ledger with bitwise operations.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    concat_ws,
    count,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tallyfit.functions.columns import column
from tallyfit.llm.texts import sanitized_text

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure condition on the text metrics. Never reuse a bit, as persisted ledgers depend on its meaning."""

    name: str
    bit: int
    fails_if: str


TOO_SHORT = QualityRule("too_short", 0, "n_words < 50")
REPEATED_WORDS = QualityRule("repeated_words", 1, "100 * n_repeat_words > 50 * n_words")
MANY_SYMBOLS = QualityRule("many_symbols", 2, "100 * n_symbols > 10 * n_words")
# Allow a single duplicate line, since a header is often repeated as the footer.
REPEATED_LINES = QualityRule(
    "repeated_lines", 3, "n_dup_lines > 1 AND 100 * dup_line_chars > 30 * line_chars"
)
ODD_WORD_LENGTH = QualityRule(
    "odd_word_length", 4, "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
)
EXCESSIVE_UPPERCASE = QualityRule("shouting", 5, "100 * n_capitals > 50 * word_chars")
FEW_LETTERS = QualityRule("few_letters", 6, "100 * n_letters < 60 * word_chars")
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    MANY_SYMBOLS,
    REPEATED_LINES,
    ODD_WORD_LENGTH,
    EXCESSIVE_UPPERCASE,
    FEW_LETTERS,
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules used to reject texts."""

    version: str
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return reduce(or_, (1 << rule.bit for rule in self.rules), 0)

    def rejects(self) -> Column:
        """Return a boolean column that is true for ledger rows failing any of the policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("v1", (TOO_SHORT, REPEATED_WORDS))
CURRENT_POLICY = QualityPolicy("v2", RULES)


def compute_text_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the metrics used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars``, ``n_letters``, ``n_capitals`` and ``n_symbols`` count code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any word trigram
    that occurs more than once in the text.
    """
    text, words, lines, distinct_lines = map(
        F.col, ("text", "words", "lines", "new_lines")
    )
    tokenized = (
        docs.select(column(id_col).alias("id"), sanitized_text(text_col).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn("word_chars", _total_length(words))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        )
        .withColumn("new_lines", array_distinct(lines))
        .withColumn("windows", _sorted_windows(words))
        .withColumn("repeat_starts", _repeat_starts(F.col("windows")))
    )
    metrics = {
        "n_words": size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": _count_characters(text, _SYMBOLS_PATTERN),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": size(lines),
        "line_chars": _total_length(lines),
        "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
        "n_letters": F.col("word_chars")
        - _count_characters(text, r"[^\p{L}\p{M}\x20\x09-\x0D]+"),
        "n_capitals": _count_characters(text, r"\p{Lu}+"),
    }
    return tokenized.select(
        F.col("id").alias(id_col),
        *(col.cast("long").alias(name) for name, col in metrics.items()),
    )


def rule_ledger(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the output of ``compute_text_metrics`` plus ``failure_bits``, a bitmask of the rules each text fails.

    There is one row per input row, including duplicates and null ids. Null or blank texts have all-zero metrics and
    fail only ``TOO_SHORT``. Other columns are not read, and empty input produces an empty ledger.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("every rule needs its own bit, from 0 to 62")
    failure_flags = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failure_bits = reduce(
        lambda acc, flag: acc.bitwiseOR(flag), failure_flags, lit(0).cast("long")
    )
    return compute_text_metrics(docs, id_col, text_col).withColumn(
        "failure_bits", failure_bits
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def rule_ablations(
    ledger: DataFrame, policies: Iterable[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute ablation statistics for each rule in each policy. An empty ledger produces no rows.

    ``n_failed`` counts the texts that fail the rule. ``n_kept`` and ``n_kept_without`` count the texts the policy
    keeps with and without the rule. ``implied_bits`` is the bitmask of rules that fail whenever this one does; the
    rule is redundant if any bit other than its own is set.
    """
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    bitmask_counts = ledger.groupBy("failure_bits").agg(count("*").alias("n_texts"))
    return (
        bitmask_counts.select("*", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(failure_bits & flag != 0, n_texts, 0))").alias("n_failed"),
            expr("sum(if(failure_bits & mask = 0, n_texts, 0))").alias("n_kept"),
            expr("sum(if(failure_bits & mask & ~flag = 0, n_texts, 0))").alias(
                "n_kept_without"
            ),
            expr("bit_and(failure_bits) FILTER (WHERE failure_bits & flag != 0)").alias(
                "implied_bits"
            ),
        )
    )


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_characters(text: Column, pattern: str) -> Column:
    return _total_length(regexp_extract_all(text, lit(pattern), 0))


def _slice_from(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _sorted_windows(words: Column) -> Column:
    """Return the sliding word windows with their start offsets, sorted so that duplicates are adjacent.

    The last two windows are null-padded and never match another window.
    """
    shifted = (
        _slice_from(words, offset).alias(f"word{offset}")
        for offset in range(_WINDOW_WORDS)
    )
    return sort_array(
        arrays_zip(*shifted, sequence(lit(0), size(words)).alias("start"))
    )


def _repeat_starts(windows: Column) -> Column:
    def starts_if_equal(window: Column, next_window: Column) -> Column:
        matches = (
            window[f"word{i}"] == next_window[f"word{i}"]
            for i in reversed(range(_WINDOW_WORDS))
        )
        return when(
            reduce(lambda a, b: a & b, matches),
            array(window["start"], next_window["start"]),
        )

    return sort_array(
        flatten(
            array_compact(zip_with(windows, _slice_from(windows, 1), starts_if_equal))
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the start of the next to avoid double counting."""
    sizes = zip_with(
        starts,
        _slice_from(starts, 1),
        lambda start, end: least(end - start, lit(_WINDOW_WORDS)),
    )
    return aggregate(sizes, lit(0), lambda acc, n_words: acc + n_words)
