"""Quality rules: one table of thresholds, compiled into one projection."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import BLANKS, let, words

#: Words of a window whose repetition counts.
WINDOW = 5

STOP_WORDS = ("the of and to in is that for it as with on by are this or an be from at "
              "der die und das den von zu mit im für auf ist des nicht ein eine "
              "de la le et les des en un une du que dans pour est au "
              "el los las y a se del por con una su para es").split()

#: Languages of the stop words, as two-letter codes.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Words from which a share of stop words says something: in fewer, the least share of 0.02 is less than one word.
STOP_WORDS_FROM = 50
#: What may stand around a word and is no part of it.
PUNCTUATION = string.punctuation + "«»‹›„“”‚‘’…–—¿¡"

#: Counts that any text must satisfy, whatever the other thresholds: name, least, most.
BASE_RULES = (("n_words", 10, None), ("repeat_percent", None, 20))

#: Ratios that a text must satisfy as well: name, least, most (None: no bound).
RULES = (
    ("mean_word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.3),
    ("marks_per_word", None, 0.5),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def _covered(w: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice, each word once.

    Windows are compared by 64-bit hash.  Sorting the hashes puts equal ones
    side by side, so the work grows with n log n even for very long texts.
    """
    last = F.size(w) - WINDOW

    def count(hashes: Column) -> Column:
        def repeated(ordered: Column) -> Column:
            same = lambda i, j: F.get(ordered, i)["h"].eqNullSafe(F.get(ordered, j)["h"])
            places = F.array_sort(F.transform(
                F.filter(F.sequence(F.lit(0), last), lambda i: same(i, i + 1) | ((i > 0) & same(i, i - 1))),
                lambda i: F.get(ordered, i)["i"]))
            # Each window adds what the next one does not cover.
            return let(places, lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n))

        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, repeated))

    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
    return F.when(last < 1, 0).otherwise(let(windows, count))


def text_counts(text: Column) -> Column:
    """Struct of the counts of a whole text (longs). A null text has none of anything.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``;
    ``n_marks``: ! and ?; ``n_stop_words``, without regard to case and
    punctuation around them; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier line; ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))

    def number(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def of_words(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
        stop = F.array(*[F.lit(x) for x in STOP_WORDS])
        counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
        return let(counts, lambda c: F.struct(*[x.cast("long").alias(name) for name, x in {
            "n_words": F.size(w),
            "word_chars": F.length(text) - number(BLANKS),
            "n_symbols": number("#*$%&|<>"),
            "n_marks": number("!?"),
            "n_stop_words": F.size(F.filter(w, lambda x: F.array_contains(stop, F.btrim(F.lower(x), F.lit(PUNCTUATION))))),
            "n_lines": c["all"],
            "n_dup_lines": c["all"] - c["distinct"],
            "n_repeat_words": _covered(w),
        }.items()]))

    return let(words(text), of_words)


def _ratios(c: Column) -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return {
        "n_words": c["n_words"],
        "repeat_percent": per(100 * c["n_repeat_words"], c["n_words"]),
        "mean_word_length": per(c["word_chars"], c["n_words"]),
        "symbols_per_word": per(c["n_symbols"], c["n_words"]),
        "marks_per_word": per(c["n_marks"], c["n_words"]),
        "stop_word_share": per(c["n_stop_words"], c["n_words"]),
        "duplicate_line_share": per(c["n_dup_lines"], c["n_lines"]),
    }


def passes(counts: Column, rules: tuple = RULES, language: Column | None = None) -> Column:
    """Whether a text with these counts stays inside all thresholds.

    The share of stop words counts only in texts of ``STOP_WORDS_FROM`` words
    or more whose language, a code like ``en`` or ``en-GB``, has stop words here.
    """
    ratios, inside = _ratios(counts), F.lit(True)
    code = F.regexp_extract(F.lower(F.lit(None).cast("string") if language is None else language), "^[a-z]+", 0)
    telling = F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(False)) & (counts["n_words"] >= STOP_WORDS_FROM)
    for name, least, most in rules:
        within = F.lit(True)
        if least is not None:
            within &= ratios[name] >= least
        if most is not None:
            within &= ratios[name] <= most
        inside &= (within | ~telling) if name == "stop_word_share" else within
    return inside


def keeps(text: Column, language: Column | None = None, rules: tuple = RULES) -> Column:
    """Whether the base rules and ``rules`` keep a text. Null, empty and blank texts fail."""
    return let(text_counts(text), lambda counts: passes(counts, BASE_RULES) & passes(counts, rules, language))


def judge(docs: DataFrame, text: str = "text", rules: tuple = RULES, language: str = "lang") -> DataFrame:
    """``docs`` with ``counts``, ``base_failed`` and ``kept``; input columns of these names are replaced.

    Null, empty and blank texts have no words and fail the base rules.  Equal
    rows get equal verdicts, and an empty table gives an empty one.  Without
    a column ``language``, no text is rejected for its stop words.
    """
    spoken = F.col(language) if language in docs.columns else None
    counted = docs.withColumn("counts", text_counts(F.col(text)))
    base = passes(F.col("counts"), BASE_RULES)
    return counted.select(*[c for c in counted.columns if c not in ("base_failed", "kept")],
                          (~base).alias("base_failed"), (base & passes(F.col("counts"), rules, spoken)).alias("kept"))
