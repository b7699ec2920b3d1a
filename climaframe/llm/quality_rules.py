"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule is evaluated once; a rule that a
document fails sets its bit.  Policies are named sets of rules, applied later to
the stored bits, so a new policy or the effect of dropping a rule needs no text.
Everything is a column expression; no row leaves its partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"  # what stands between words
SYMBOLS = r"[^#*$%&|<>]+"  # everything but the symbols counted

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Rules by bit.  Each is the condition of a failure; counts are compared in
# whole numbers, so no rounding decides.
RULES: dict[str, Column | str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}
CURRENT_POLICY = "v2"


def bits(rules: tuple[str, ...]) -> int:
    """The mask of a set of rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure(frame: DataFrame, column: str = "text") -> DataFrame:
    """Every row with the counts in ``MEASURES``; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  Windows are first compared by hash: each is packed
    with its position into one number, so that equal ones are neighbours after
    sorting.  Long texts leave few bits for the hash, so the windows found are
    sorted again by their words, which decide.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    own = [c for c in frame.columns if c.lower() not in MEASURES]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = frame.select(
        *[F.col(f"`{c}`") for c in own],
        F.array_remove(F.split(text, GAPS), "").alias("__words"),
        F.length(F.regexp_replace(text, GAPS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        lines.alias("__lines"),
    )
    word, size = F.col("__words"), F.size("__words")
    # As many bits as the largest position needs.
    width = F.length(F.bin(size.cast("long")))

    def packed(i: Column) -> Column:
        window = F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2))
        return F.call_function("shiftleft", window, F.col("__width")).bitwiseOR(i.cast("long"))

    windows = counted.withColumn("__width", width).withColumn(
        "__windows",
        F.when(size >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), size - 3), packed))).otherwise(
            F.array().cast("array<bigint>")
        ),
    )
    window = F.col("__windows")

    def hashed(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("__width"))

    def repeated(value: Column, at: Column) -> Column:
        mine = hashed(value)
        return F.coalesce(mine == hashed(F.get(window, at - 1)), F.lit(False)) | F.coalesce(
            mine == hashed(F.get(window, at + 1)), F.lit(False)
        )

    def position(value: Column) -> Column:
        return value - F.call_function("shiftleft", hashed(value), F.col("__width"))

    def spelled(value: Column) -> Column:
        i = position(value).cast("int")
        three = F.struct(*[F.get(word, i + k).alias(f"word{k}") for k in range(3)])
        return F.struct(three.alias("words"), i.alias("at"))

    alike = F.col("__alike")

    def confirmed(value: Column, at: Column) -> Column:
        return F.coalesce(value["words"] == F.get(alike, at - 1)["words"], F.lit(False)) | F.coalesce(
            value["words"] == F.get(alike, at + 1)["words"], F.lit(False)
        )

    found = (
        windows.withColumn("__found", F.filter(window, repeated))
        .withColumn("__alike", F.sort_array(F.transform("__found", spelled)))
        .withColumn("__at", F.sort_array(F.transform(F.filter(alike, confirmed), lambda value: value["at"])))
    )
    at = F.col("__at")
    covered = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(3)), F.lit(3)))
    return found.select(
        *[F.col(f"`{c}`") for c in own],
        size.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        "n_capitals",
    )


def ledger(frame: DataFrame, column: str = "text") -> DataFrame:
    """Every row with its measurements and ``failures``, one bit for each failed rule."""
    names = list(RULES)
    failed = [
        F.when(F.expr(RULES[name]), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, name in enumerate(names)
    ]
    return measure(frame, column).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), failed))


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a row of a ledger fails no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long")) == 0


def passing(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of a ledger that fail no rule of a policy.

    The counts of judged and kept rows are observed on the way.  A filter is not
    moved below an observation; moved below the measurements, it would hold
    their expressions again for every use, too many to plan.
    """
    counts = [F.count("*").alias("judged"), F.count(F.when(passes(policy), 1)).alias("kept")]
    return entries.observe("quality_rules", *counts).where(passes(policy))


def ablations(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first reduced to one row for each set of failures.
    """
    mask = bits(POLICIES[policy])
    sets = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    )
    return (
        sets.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )
