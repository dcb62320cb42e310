"""Line-first document cleaning and text statistics, in Spark expressions only.

Every line is judged by itself; failing lines are removed, and a document
that loses too much of its text that way is rejected.  All expressions work
on the columns of one row, so the table is read once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space and tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Shares of a document that may fail before all of it is rejected.
MAX_LOST_SHARE = 0.5

# Bars part the entries of a menu if there is one for so many words at least.
WORDS_PER_BAR = 8
# A notice fails lines of up to so many words, and longer ones of which it makes up
# a quarter: an article may well mention one.
NOTICE_WORDS = 25

# Footers and notices that are no prose of the page's own.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use",
               "terms of service", "subscribe to our newsletter", "enable javascript",
               "lorem ipsum")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text; an empty array for null and blank texts."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+")).otherwise(
        F.array().cast("array<string>"))


def without(text: Column, characters: str) -> Column:
    """``text`` without any of the ``characters``."""
    for character in characters:  # plain byte searches, faster than translate()
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    A window is packed as 39 bits of hash above its place, so one sort of
    plain integers brings equal windows together; neighbours are then compared
    word by word, and the places of repeated windows give the words covered.
    """
    places = 1 << 24
    packed = F.array_sort(F.slice(F.transform(
        tokens, lambda word, i: F.shiftrightunsigned(
            F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)), 1)
        .bitwiseAND(~(places - 1)).bitwiseOR(i.cast("bigint"))), 1, F.size(tokens) - 2))

    def place(entry: Column) -> Column:
        return entry.bitwiseAND(places - 1).cast("int")

    def same(one: Column, two: Column) -> Column:
        return (F.abs(one - two) < places) & F.forall(
            F.array(*map(F.lit, range(3))),
            lambda k: F.get(tokens, place(one) + k) == F.get(tokens, place(two) + k))

    def repeated(order: Column) -> Column:
        return F.array_sort(F.transform(
            F.filter(order, lambda x, i: same(x, F.get(order, i - 1))
                     | same(x, F.get(order, i + 1))), place))

    def covered(found: Column) -> Column:
        return F.aggregate(
            found, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")),
            lambda s, p: F.struct((s["n"] + F.least(p - s["at"], F.lit(3))).alias("n"),
                                  p.alias("at")),
            lambda s: s["n"].cast("bigint"))

    return F.when(F.size(tokens) >= 4,
                  let(packed, lambda order: let(repeated(order), covered))).otherwise(
                      F.lit(0).cast("bigint"))


def line_fails(line: Column) -> Column:
    """Whether a line with words is navigation, boilerplate or broken text.

    * punctuation: more than a tenth of its characters are symbols, or it
      shouts: ``!!`` after at least a third of its words;
    * navigation: three or more short entries parted by bars;
    * boilerplate: a well-known notice on a short line, or as a good part of a
      longer one;
    * stuttering: ten words or more of which at most a fifth are distinct.
    """
    length = F.length(line)
    symbols = length - F.length(without(line, SYMBOLS))
    bars = length - F.length(without(line, "|"))
    shouts = length - F.length(F.replace(line, F.lit("!!"), F.lit("!")))

    def notice(tokens: Column) -> Column:
        return let(F.lower(line), lambda low: reduce(
            or_, (F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE)) & (
                (F.size(tokens) <= NOTICE_WORDS) | (4 * reduce(add, (
                    F.length(low) - F.length(F.replace(low, F.lit(phrase), F.lit("")))
                    for phrase in BOILERPLATE)) >= length)))

    return let(words(line), lambda tokens: (
        (symbols * 10 > length) | (shouts * 3 >= F.size(tokens)) & (shouts > 0)
        | (bars >= 2) & (bars * WORDS_PER_BAR >= F.size(tokens)) | notice(tokens)
        | ((F.size(tokens) >= 10)
           & (F.size(F.array_distinct(tokens)) * 5 <= F.size(tokens)))))


def clean_lines(documents: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """The documents with text statistics, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or more than
    half of them repeated), ``lost_chars`` (word characters on failed
    lines), ``clean_text`` (the lines that passed, blank ones included) and
    ``kept``: the base rules pass and at most ``max_lost_share`` of the word
    characters was lost.  Columns of the input by these names are replaced.

    Null and blank texts have zero counts, fail the base rules and are not
    kept.  Every input row gives one output row, repeated rows included.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "lost_chars", "clean_chars", "clean_text", "kept")
    documents = documents.drop(*added)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda line: F.trim(line, F.lit(SPACES)) != "")
    passed = F.filter(lines, lambda line: (F.trim(line, F.lit(SPACES)) == "")
                      | ~line_fails(line))
    long = "bigint"
    stats = let(words(text), lambda tokens: let(filled, lambda rows: let(
        F.array_join(passed, "\n"), lambda clean: F.struct(
            F.size(tokens).cast(long).alias("n_words"),
            F.length(F.array_join(tokens, "")).cast(long).alias("word_chars"),
            (F.length(text) - F.length(without(text, SYMBOLS))).cast(long).alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast(long).alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.length(without(clean, SPACES)).cast(long).alias("clean_chars"),
            clean.alias("clean_text")))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # A generator keeps later filters from repeating the whole computation.
    return (documents.select(*documents.columns, F.inline(F.array(stats)))
            .withColumn("lost_chars", F.col("word_chars") - F.col("clean_chars"))
            .drop("clean_chars").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("lost_chars") <= max_lost_share * F.col("word_chars"))))
