"""Quality filtering based on a ledger of per-document metrics and a bitmask of failed rules.

Building the ledger is the expensive step and does not depend on any policy. Once it is stored,
applying a new policy or running a rule ablation takes only bitwise operations on one integer per
document. Everything here is a Spark expression, and building the ledger needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hazecast.llm.columns import (
    WORD_PATTERN,
    count_matches,
    bind_once,
    text_or_empty,
    with_struct_fields,
)

WINDOW_WORDS = 3
SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"

# Each rule's failure predicate over the text metrics. A rule's bit is its position in this dict,
# so new rules must be appended at the end to keep stored ledgers valid.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capitals
    > 50 * (m.word_chars - m.n_non_letters),
    "few_letters": lambda m: 100 * m.n_non_letters > 50 * m.word_chars,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self, failed_rules: Column) -> Column:
        return failed_rules.bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_phrases"))
MARKUP_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines"))
PROSE_POLICY = QualityPolicy(
    3,
    (
        *MARKUP_POLICY.rules,
        "short_words",
        "long_words",
        "mostly_capitals",
        "few_letters",
    ),
)


def _find_duplicate_entries(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort an array and return the entries that match an adjacent one according to ``is_match``."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return is_match(entry, get(sorted_entries, index - 1)) | is_match(
                entry, get(sorted_entries, index + 1)
            )

        return F.filter(sorted_entries, has_duplicate)

    return bind_once(sort_array(entries), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n) time.

    N-grams are first sorted as integer keys (hash in the high bits, position in the low), which
    rules out nearly all of them. Only the remaining candidates are sorted and compared as text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("phrase"),
            position.alias("place"),
        )

    positions = sequence(lit(0), size(words) - WINDOW_WORDS)
    keys = transform(
        positions, lambda p: shiftleft(F.hash(*get_ngram(p)).cast("long"), 32) + p
    )
    candidates = _find_duplicate_entries(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, decode_key), lambda a, b: a.phrase == b.phrase
    )
    spans = transform(
        duplicates, lambda ngram: sequence(ngram.place, ngram.place + WINDOW_WORDS - 1)
    )
    covered_count = size(array_distinct(flatten(spans)))
    return when(size(words) > WINDOW_WORDS, covered_count).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of all metrics used by the rules. ``text`` must not be null."""

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_non_letters": count_matches(text, _NON_LETTER_PATTERN),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _entry(text: Column) -> Column:
    def add_failed_rules(metrics: Column) -> Column:
        bits = (
            when(predicate(metrics), RULE_BITS[name]).otherwise(0)
            for name, predicate in RULES.items()
        )
        return metrics.withField("failed_rules", sum(bits).cast("long"))

    return bind_once(compute_text_metrics(text), add_failed_rules)


def build_quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text metrics and ``failed_rules``, a bitmask of the rules that each text fails.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines,
    ``n_dup_lines`` those that duplicate an earlier one, and ``n_repeat_words`` the words in any
    repeated trigram. Null or empty text has 0 for every metric and fails only ``few_words``.
    A value exactly at a threshold passes. Texts are never truncated, and rows are not
    deduplicated.
    """
    return with_struct_fields(docs, _entry(text_or_empty(text)))


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger. The text column is not required."""
    is_kept = ~policy.rejects(col("failed_rules"))
    return ledger_df.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged."""
    ledger_df = build_quality_ledger(docs.select(text, struct("*")).toDF("text", "row"))
    return apply_policy(ledger_df, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return each rule's impact under ``policy``: one row per rule, or none for an empty ledger.

    ``failing_docs`` counts the documents that fail the rule. ``decided_docs`` and ``decided_words``
    cover those that fail no other rule of the policy, so they would be kept without the rule and
    rejected with it. ``ever_with`` and ``always_with`` are bitmasks of the other rules failed by
    any and by all of the failing documents, respectively.
    """
    mask_counts_df = ledger_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = (
        struct(lit(name).alias("rule"), lit(b).alias("bit"))
        for name, b in RULE_BITS.items()
    )
    bit = col("bit")
    failed_rules = col("failed_rules")
    fails_rule = failed_rules.bitwiseAND(bit) != 0
    other_failures = failed_rules.bitwiseAND(bitwise_not(bit))
    is_only_failure = fails_rule & ~policy.rejects(other_failures)
    return (
        mask_counts_df.select("*", inline(array(*rules)))
        .groupBy("rule", "bit", policy.rejects(bit).alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(when(fails_rule, other_failures)).alias("ever_with"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
        )
    )
