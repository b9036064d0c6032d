"""Per-document text statistics as one native column expression.

Words are runs of characters other than the six ASCII white-space characters.  Every
statistic is taken over the whole text; a NULL text counts as an empty one.  All of it
stays in the JVM: higher-order functions over the word array, no Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_upper_words", "n_stops",
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where lambdas inside refer to it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array without any."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")
    )


def count_characters(text: Column, characters: str) -> Column:
    rest = reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)
    return F.char_length(text) - F.char_length(rest)


def _repeated_line_count(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered_by_repeats(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once, each word counted once.

    The (hash, position) pairs are sorted, so equal windows are neighbours; the positions
    found are sorted again and each adds the words up to the next one, a window at most.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_pairs: Column) -> Column:
        marked = F.transform(
            sorted_pairs,
            lambda pair, j: F.when(
                (pair["h"] == F.get(sorted_pairs, j - 1)["h"]) | (pair["h"] == F.get(sorted_pairs, j + 1)["h"]),
                pair["i"],
            ),
        )
        return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda p, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(positions, j + 1) - p, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(let(pairs, repeated), covered)


def _repeated_word_count(words: Column) -> Column:
    def over_hashes(h: Column) -> Column:
        windows = F.transform(
            F.slice(h, F.lit(1), F.size(h) - (REPEAT_WINDOW - 1)),
            lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, REPEAT_WINDOW))),
        )
        return let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_by_repeats(w)).otherwise(0),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > REPEAT_WINDOW, let(hashes, over_hashes)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of the long fields named in ``STATISTICS``."""
    def over_text(t: Column) -> Column:
        def over_words(w: Column) -> Column:
            fields = {
                "n_words": F.size(w),
                "word_chars": F.char_length(t) - count_characters(t, WHITESPACE),
                "n_symbols": count_characters(t, SYMBOLS),
                "n_dup_lines": _repeated_line_count(t),
                "n_repeat_words": _repeated_word_count(w),
                "n_distinct_words": F.size(F.array_distinct(w)),
                "n_upper_words": F.size(F.filter(w, lambda x: (x == F.upper(x)) & (x != F.lower(x)))),
                "n_stops": count_characters(t, ".!?"),
            }
            return F.struct(*(fields[name].cast("long").alias(name) for name in STATISTICS))

        return let(words_of(t), over_words)

    return let(F.coalesce(text, F.lit("")), over_text)
