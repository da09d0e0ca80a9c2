"""Document fingerprints from closed syncmers.

A run of ``RUN`` words is an anchor if the smallest hash of its inner word pairs is the first or the last of them. That
depends on the run alone and not on what stands around it, so two documents that share a passage choose
the same anchors in it, in the same order. On average one run in two is an anchor. The fingerprint lists the
hashes of all anchors of the whole text in order.

Everything is SQL expressions. A text without such a run, or of fewer words than a run, has one anchor, its whole sequence of
words. In scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 5
PAIRS = RUN - 1
WHITE_SPACE = " \t\n\x0b\f\r"
#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (r"[\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """The hashes of a text's anchors in order, as array<int>; empty for a null or blank text."""
    trimmed = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 "), F.lit(WHITE_SPACE))

    def of_pairs(pairs: Column) -> Column:
        def chosen(i: Column) -> Column:
            least = F.least(*(F.get(pairs, i + j) for j in range(PAIRS)))
            return (F.get(pairs, i) == least) | (F.get(pairs, i + PAIRS - 1) == least)

        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - PAIRS), chosen)
        return F.transform(starts, lambda i: F.hash(F.get(pairs, i), F.get(pairs, i + 1), F.get(pairs, i + PAIRS - 1)))

    def of_words(words: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
        whole = F.array(F.hash(words))
        return F.when(F.size(words) < RUN, whole).otherwise(
            _let(_let(pairs, of_pairs), lambda found: F.when(F.size(found) == 0, whole).otherwise(found)))

    return F.when(trimmed == "", F.array().cast("array<int>")).otherwise(
        _let(F.split(trimmed, r"[\x20\x09-\x0D]+"), of_words))


def fingerprint(found: Column) -> Column:
    """Anchors as text: hexadecimal numbers with a space between."""
    return F.array_join(F.transform(found, lambda a: F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Twice the number of shared anchors over the number of both, from 0 to 1; 1 for two blank texts."""
    total = F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / total)
