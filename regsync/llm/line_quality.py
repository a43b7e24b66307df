"""Cleaning documents line by line, then rejecting those that lost too much.

Every line is judged on its own: does it hold sentences, is it navigation, is it
boilerplate. Lines that fail are removed; a document that loses more than
``MOST_LOST`` of its characters is rejected, since what is left is not its text.
A second set of measures covers the whole text (words, symbols, repeats). All of it
is DataFrame expressions over one scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm.common import bind, read_table

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
#: Largest part of words, in percent, that may lie in repeated windows.
MOST_REPEATED = 20
REPEAT_WINDOW = 5
#: Largest part of a text's characters that removed lines may hold.
MOST_LOST = 0.5
#: Characters from which a line needs a sentence mark, and up to which it can be a notice.
SENTENCE_CHARS = 30
NOTICE_CHARS = 200

#: A sentence mark after a letter, digit or closing sign and before a space or the line's end.
SENTENCE = r"[\p{L}\p{N}\"')\]»”][.!?…。！？]+[\"')\]»”]*(\s|$)"
#: Separators between the entries of a menu.
MENU_SIGN = r"[|»›·•→]"
#: Phrases of site notices and licence lines.
BOILERPLATE = (r"(?i)\b(all rights reserved|cookie (policy|settings)|accept (all )?cookies|privacy policy|"
               r"terms (of (use|service)|and conditions)|enable javascript|powered by|click here|"
               r"sign (in|up)|log ?in|subscribe|newsletter|share (this|on)|follow us|skip to content|back to top)\b")


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def n_symbols(text: Column) -> Column:
    """How many characters of ``SYMBOLS`` a text holds."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]", ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that the text holds twice or more.

    ``words`` is a lambda variable or a column, as it is looked up for every window. Only
    where some window repeats are the windows sorted to find which.
    """
    def covered(windows: Column) -> Column:
        def neighbours(order: Column) -> Column:
            # Equal windows stand side by side in `order`.
            same = lambda a, b: F.coalesce(F.get(order, a)["h"] == F.get(order, b)["h"], F.lit(False))
            repeated = F.filter(order, lambda w, i: same(i, i + 1) | same(i, i - 1))
            return bind(F.sort_array(F.transform(repeated, lambda w: w["at"])), lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.get(at, i + 1) - p)),
                F.lit(0), lambda total, n: total + n))
        return bind(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), neighbours)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WINDOW))))
    return F.when(F.size(words) <= REPEAT_WINDOW, F.lit(0)).otherwise(
        bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def line_passes(line: Column) -> Column:
    """Whether a line is text: short, or with a sentence and few symbols; no menu and no boilerplate."""
    n_words = F.size(F.split(line, " "))
    punctuated = (F.length(line) < SENTENCE_CHARS) | line.rlike(SENTENCE)
    noisy = line.rlike(f"[{SYMBOLS}]") & (2 * n_symbols(line) > n_words)
    navigation = line.rlike(MENU_SIGN) & (3 * (F.size(F.split(line, MENU_SIGN)) - 1) >= n_words)
    boilerplate = (F.length(line) <= NOTICE_CHARS) & line.rlike(BOILERPLATE)
    return punctuated & ~noisy & ~navigation & ~boilerplate


def assess(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct ``into`` to every row; other columns pass.

    It holds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``cleaned`` (the text without failed lines),
    ``n_lost_lines`` and ``kept``. A null text counts as an empty one, has no words
    and is not kept. Repeated rows are judged alike; an existing column ``into``
    is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(value, "\n", -1)
    measured = docs.withColumn(into, F.struct(
        bind(words_of(value), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))).alias("words"),
        n_symbols(value).cast("long").alias("n_symbols"),
        bind(F.filter(lines, lambda line: line.rlike(WORD)),
             lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.filter(lines, line_passes).alias("good"),
        F.size(lines).alias("n_lines"),
        F.length(value).alias("n_chars")))
    q = F.col(into)
    words, cleaned = q["words"], F.array_join(q["good"], "\n")
    failed = ((words["n_words"] < LEAST_WORDS)
              | (100 * words["n_repeat_words"] > MOST_REPEATED * words["n_words"]))
    return measured.withColumn(into, F.struct(
        words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"),
        q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        cleaned.alias("cleaned"), (q["n_lines"] - F.size(q["good"])).alias("n_lost_lines"),
        (~failed & (F.length(cleaned) >= (1 - MOST_LOST) * q["n_chars"])).alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    assessed = assess(read_table(spark, root, "documents").select("doc_id", "text"))
    return assessed.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_lines")))
