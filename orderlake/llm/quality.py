"""Quality rules: word, symbol, stop-word and line figures held against a table of limits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Frequent function words of English, German, French and Spanish; prose holds some of them.
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with", "der", "die", "und", "das", "le", "la", "et", "de", "que", "el", "y")
#: Each rule: a figure from the projection, and the least and the most it may be (None: no limit).
LIMITS = (
    ("n_words", 50, 100_000),
    ("mean_word_chars", 2, 12),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.005, None),
    ("dup_line_ratio", None, 0.4),
    ("repeat_word_ratio", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, though ``body`` may use it often."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for a null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE))


def repeated_window_words(words: Column) -> Column:
    """The number of words that stand in a 3-word window found twice or more.

    Windows are numbers: a part of their hash with their position behind it, so
    sorting brings equal windows together.  The few neighbours that agree are
    sorted again by their whole hash, then their positions give the words covered.
    """
    window_hash = lambda w, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    position_bits = 30

    def neighbours(ordered: Column, key: Callable[[Column], Column]) -> Column:
        same = lambda x, other: F.coalesce(key(x) == key(other), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))

    def covered(places: Column) -> Column:
        step = lambda total, i: total + F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - F.get(places, i), F.lit(3)))
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), F.lit(0), step)

    def count(w: Column) -> Column:
        numbers = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.shiftleft(window_hash(w, i), position_bits).bitwiseOR(i.cast("long")),
        )
        likely = let(F.sort_array(numbers), lambda n: neighbours(n, lambda x: F.shiftright(x, position_bits)))
        place = lambda x: x.bitwiseAND(F.lit((1 << position_bits) - 1)).cast("int")
        exact = F.transform(likely, lambda x: F.struct(window_hash(w, place(x)).alias("hash"), place(x).alias("place")))
        sure = let(F.sort_array(exact), lambda n: neighbours(n, lambda x: x["hash"]))
        places = F.sort_array(F.transform(sure, lambda x: x["place"]))
        return let(places, lambda p: F.when(F.size(p) == 0, F.lit(0)).otherwise(covered(p)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(count(words))


def measured(text: Column) -> Column:
    """All figures of a text as one struct."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(words_of(text), figures)


def quality_checked(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limits: tuple = LIMITS, base: str = "false"
) -> DataFrame:
    """Figures of each text and whether it keeps within ``limits``, in one projection.

    ``limits`` is a table of (figure, least, most) over the columns returned;
    ``base`` is a condition over them that fails a text beforehand.  Ratios are
    per word, but ``dup_line_ratio`` is per line; they are 0 for a text without
    words.  Returns ``doc_id``, the figures, ``base_failed``, ``failed_rules``
    (names of the limits broken) and ``kept``.  Null, empty and blank texts have
    no words.  Rows are neither shuffled nor dropped.
    """
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    figures = docs.select(F.col(doc_id).alias("doc_id"), measured(F.col(text)).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_stop_words", "m.lines.n_lines", "m.lines.n_dup_lines", "m.n_repeat_words"
    )
    ratios = figures.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
    })
    broken = [
        F.when((F.col(name) < low if low is not None else F.lit(False)) | (F.col(name) > high if high is not None else F.lit(False)), name)
        for name, low, high in limits
    ]
    return (
        ratios.withColumn("failed_rules", F.array_compact(F.array(*broken))).withColumn("base_failed", F.expr(base))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
