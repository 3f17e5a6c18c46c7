"""Quality rules for prose, compiled from a threshold table into one projection.

Every measure is a Spark SQL expression over the whole text; nothing runs in Python and
no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Keep a text whose `measure` lies within `least` and `most`; None sets no bound."""

    measure: str
    least: float | None
    most: float | None


#: Base rules: a text that breaks one of them is rejected whatever the others say.
BASE_RULES = [Rule("n_words", 50, None), Rule("repeat_ratio", None, 0.5)]

#: Rules on the shape of prose. Loose enough for lists, short notes and quoted code.
PROSE_RULES = [
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
]

#: Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his i in is it not of on or that the they this to was were "
    "which with you au aux ce cette dans de des du elle en est et il je la le les leur mais ne nous ou par pas plus pour "
    "que qui sa se ses son sur un une vous aber als auch auf aus bei das dem den der die ein eine einen einer er es für "
    "hat ich im ist mit nach nicht sich sie sind so und von war werden wie wir zu zum zur al como con del el ella ellos "
    "las lo los más me mi muy no o para pero por si sin sobre su sus también una y ya"
).split()

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of `width` words that occurs again in the same text.

    Windows are compared by 64-bit hashes. Most texts have no repeated window and stop at
    the first comparison; the others sort their windows, so that equal ones meet.
    """
    def count_covered(starts: Column) -> Column:
        ahead = F.transform(starts, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))))
        return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: (F.get(ordered, i + 1)["hash"] == w["hash"])
                         | (F.when(i > 0, F.get(ordered, i - 1)["hash"]) == w["hash"]))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def of_windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(ordered, lambda o: let(repeated_starts(o), count_covered)))

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))
    return let(windows, of_windows)


def measures(text: Column) -> Column:
    """The measures of a text as one struct; a null text is measured as an empty one.

    n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>), n_lines (lines
    with a word), n_dup_lines (those equal to an earlier line), n_repeat_words (words in
    three-word windows that occur again) and n_stop_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    by_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words")))
    by_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l"), symbols.alias("s")), lambda m: F.struct(
        *[m["w"][c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
        *[m["l"][c].cast("long").alias(c) for c in ("n_lines", "n_dup_lines")],
        m["s"].cast("long").alias("n_symbols")))


def ratios(m: Column) -> dict[str, Column]:
    """What rules can name, from the struct of `measures`; ratios of empty texts are null."""
    over = lambda part, whole: m[part] / F.nullif(m[whole], F.lit(0))
    return {
        "n_words": m["n_words"],
        "mean_word_length": over("word_chars", "n_words"),
        "symbol_ratio": over("n_symbols", "n_words"),
        "stop_word_ratio": over("n_stop_words", "n_words"),
        "dup_line_ratio": over("n_dup_lines", "n_lines"),
        "repeat_ratio": over("n_repeat_words", "n_words"),
    }


def broken(rules: list[Rule], m: Column) -> Column:
    """Whether a text breaks any of the rules; a measure that is null breaks none."""
    values, tests = ratios(m), [F.lit(False)]
    for rule in rules:
        if rule.least is not None:
            tests.append(F.coalesce(values[rule.measure] < rule.least, F.lit(False)))
        if rule.most is not None:
            tests.append(F.coalesce(values[rule.measure] > rule.most, F.lit(False)))
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def assess(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures and verdict for each row: doc_id, the measures, base_failed and kept.

    Rows keep their number and order; repeated rows are assessed alike. Empty and null
    texts have no words and fail the base rules.
    """
    m = F.col("_m")
    failed = broken(BASE_RULES, m)
    return (docs.select("doc_id", measures(F.col("text")).alias("_m"))
            .select("doc_id", "_m.*", failed.alias("base_failed"),
                    (~failed & ~broken(PROSE_RULES if rules is None else rules, m)).alias("kept")))


def keep_good(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of `docs` whose text passes all rules, with their columns unchanged."""
    m = measures(F.col("text"))
    wanted = BASE_RULES + (PROSE_RULES if rules is None else rules)
    return docs.filter(let(m, lambda x: ~broken(wanted, x)))
