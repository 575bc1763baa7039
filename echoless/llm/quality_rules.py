"""Quality rules recorded in a ledger: each text's metrics are computed once, and each failed rule sets one bit.

Policies, policy comparisons and ablations read only the ledger, so changing a policy never rescans the texts.
Only built-in Spark functions are used. Most thresholds follow Rae et al., "Scaling language models", 2021.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.columns import select_document_columns, let
from echoless.sources.folders import Folder, Location, resolve_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a text fails. Stored ledgers rely on its bit never changing."""

    bit: int
    name: str
    fails: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"the bit of {self.name} must be from 0 to 62")


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "mostly_capitals", "100 * n_capitals > 50 * word_chars"),
    Rule(5, "too_few_letters", "100 * n_non_letters > 40 * word_chars"),
    Rule(6, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(7, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "too_many_words", "n_words > 100000"),
)


def mask_of(*names: str, rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules."""
    bits = {rule.name: rule.bit for rule in rules}
    return sum(1 << bits[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keeps texts that fail no rule in the ``required`` mask and at most ``tolerated`` in the ``advisory`` mask."""

    version: int
    required: int
    advisory: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column | None = None) -> Column:
        """Return whether a failure bitmask passes the policy. Defaults to the ledger's ``failures`` column."""
        failures = F.col("failures") if failures is None else failures
        n_advisory_failures = F.bit_count(failures.bitwiseAND(self.advisory))
        return (failures.bitwiseAND(self.required) == 0) & (
            n_advisory_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, mask_of("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    required=BASE_POLICY.required
    | mask_of(
        "too_many_symbols", "repeated_lines", "mostly_capitals", "too_few_letters"
    ),
    advisory=mask_of(
        "odd_word_length", "mostly_bullets", "trailing_ellipses", "too_many_words"
    ),
    tolerated=1,
)


def rule_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, the metrics of its full text, and ``failures``, the bitmask of failed rules.

    Words are separated by ASCII whitespace, and blank lines are not counted. The metrics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_lines``,
    ``n_dup_lines`` (equal to an earlier line), ``n_bullet_lines``, ``n_ellipsis_lines`` and ``n_repeat_words`` (words
    in any repeated trigram). Nothing is shuffled, and a text of n words takes O(n log n) time.

    A null or empty text has 0 for every metric and fails only ``too_few_words``. Rows with a null or duplicate
    ``doc_id`` each get their own entry, extra columns are ignored, and an empty input returns an empty ledger.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules have the same bit")
    tokenized_df = select_document_columns(documents).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(
            F.filter(
                "lines", lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(F.filter("lines", _ends_in_ellipsis)),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
    }
    metrics_df = tokenized_df.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    # Block predicate pushdown, or a filter on the rule results would recompute the metrics for every rule.
    metrics_df = metrics_df.select(F.inline(F.array(F.struct("*"))))
    failure_bits = (
        F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    )
    return metrics_df.withColumn(
        "failures",
        reduce(lambda a, b: a.bitwiseOR(b), failure_bits, F.lit(0).cast("long")),
    )


def write_ledger(
    documents: DataFrame, path: Location | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the ``rule_ledger`` and its rules to a new shared folder (scratch by default), and read it back."""
    folder = resolve_work_folder(documents.sparkSession, path)
    if not (folder / "entries").publish(
        rule_ledger(documents, rules), {"rules": list(map(asdict, rules))}
    ):
        raise FileExistsError(f"{folder} already holds a ledger")
    return read_ledger(documents.sparkSession, folder, rules)


def read_ledger(
    spark: SparkSession, path: Location, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Read a stored ledger. It must have been built with all of ``rules``, or an unevaluated rule would seem to pass."""
    entries = Folder(spark, str(path)) / "entries"
    stored_rules = entries.note()["rules"]
    if missing_rules := [
        rule.name for rule in rules if asdict(rule) not in stored_rules
    ]:
        raise ValueError(
            f"the ledger in {path} was made without, or with another version of: {', '.join(missing_rules)}"
        )
    return spark.read.parquet(entries.path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report the effect of removing each ``rule`` from a policy. An empty ledger returns no rows.

    ``n_failing`` documents fail the rule, and ``n_regained`` more (``words_regained`` words) would be kept without
    it. ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all, or any, of the failing documents.
    """
    rule_masks = F.array(
        *(
            F.struct(F.lit(rule.name), F.lit(1 << rule.bit).cast("long"))
            for rule in rules
        )
    )
    ablations = _aggregate_by_failures(ledger).select(
        "*", F.inline(rule_masks).alias("rule", "mask")
    )
    fails_rule = F.col("failures").bitwiseAND(F.col("mask")) != 0
    other_failures = F.col("failures").bitwiseAND(F.bitwise_not("mask"))
    is_regained = policy.keeps(other_failures) & ~policy.keeps()
    return ablations.groupBy("rule").agg(
        F.sum(fails_rule.cast("long") * F.col("n_documents")).alias("n_failing"),
        F.sum(is_regained.cast("long") * F.col("n_documents")).alias("n_regained"),
        F.sum(is_regained.cast("long") * F.col("n_words")).alias("words_regained"),
        F.coalesce(F.bit_and(F.when(fails_rule, other_failures)), F.lit(0)).alias(
            "always_with"
        ),
        F.coalesce(F.bit_or(F.when(fails_rule, other_failures)), F.lit(0)).alias(
            "ever_with"
        ),
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` for each combination of ``kept_before`` and ``kept_after``."""
    by_outcome = _aggregate_by_failures(ledger).groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return by_outcome.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams makes duplicates adjacent."""

    def build_ngram(first_word: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ",
            first_word,
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return let(F.sort_array(F.transform(first_words, build_ngram)), count_covered_words)
