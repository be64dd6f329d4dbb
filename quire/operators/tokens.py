"""Lines, tokens and theme tokens: the shared front of every word analysis.

A token is a piece of a cleaned line split at each single space U+0020, so
punctuation stays attached ('night,' is not 'night') and a double space gives
an empty token.  Tokens are produced by ``explode(split(...))`` (a ``Generate``
node) and never collected per poem, so a poem of any length streams through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_line, has_ascii_alnum

#: Lines whose words one task holds in memory at once, about two million words.
TASK_LINES = 1 << 18


def corpus_lines(lines: DataFrame, poems: DataFrame | None) -> DataFrame:
    """Lines whose poem_id is in ``poems`` (repeated rows kept).

    Spark broadcasts the ids when they are few, and otherwise splits the
    partition of a poem that holds a large share of the lines."""
    return lines if poems is None else lines.join(poems.select("poem_id"), "poem_id", "left_semi")


def kept_lines(lines: DataFrame, poems: DataFrame | None = None) -> DataFrame:
    """Cleaned lines: quotes deleted, trimmed to the outer ASCII letters or
    digits; null lines and lines left empty are dropped, numbers unchanged."""
    # A line survives cleaning exactly when it holds an ASCII letter or digit
    # (quotes are neither); testing that first keeps the cleaning expression
    # out of the filter, so it runs once per kept line.
    present = lines.filter(has_ascii_alnum("line_content"))
    return corpus_lines(present, poems).withColumn("line_content", clean_line("line_content"))


def split_tokens(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, " ")


def line_tokens(lines: DataFrame, poems: DataFrame | None = None, keep: tuple[str, ...] = ("line_id", "poem_id")) -> DataFrame:
    """One row per token of every kept line: token_position from 1, token as
    written and word, its Unicode lower-case form.  Empty tokens are kept."""
    kl = kept_lines(lines, poems)
    exploded = kl.select(*keep, F.posexplode(split_tokens("line_content")).alias("pos", "token"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("token_position"),
        "token",
        F.lower("token").alias("word"),
    )


def words(lines: DataFrame, poems: DataFrame | None = None, keep: tuple[str, ...] = ("poem_id",)) -> DataFrame:
    """Lower-cased tokens with only the columns ``keep`` (empty tokens kept)."""
    kl = kept_lines(lines, poems)
    return kl.select(*keep, F.explode(split_tokens(F.lower("line_content"))).alias("word"))


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words of every list."""
    return stop_words.select(F.lower("word").alias("word")).where(F.col("word").isNotNull()).distinct()


def is_theme_word(word: Column | str = "word") -> Column:
    """The token-shape part of the theme-word rule: more than 2 characters, no
    ASCII apostrophe and no final comma (the stop-word test is a join)."""
    w = F.col(word) if isinstance(word, str) else word
    return (F.length(w) > 2) & ~w.contains("'") & ~w.endswith(",")


def drop_stop_words(df: DataFrame, stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Remove rows whose ``word`` is a stop word of any list, case ignored.

    Spark broadcasts the list when its files are small."""
    stops = stop_word_set(stop_words).withColumnRenamed("word", "_stop")
    return df.join(stops, F.lower(F.col(word)) == F.col("_stop"), "left_anti")


def theme_words(
    lines: DataFrame,
    poems: DataFrame | None,
    stop_words: DataFrame,
    keep: tuple[str, ...] = ("poem_id",),
) -> DataFrame:
    """Theme tokens: lower-cased tokens over 2 characters, with no apostrophe
    or final comma, that are not stop words."""
    w = words(lines, poems, keep).filter(is_theme_word("word"))
    return drop_stop_words(w, stop_words)


def count_words(df: DataFrame, by: tuple[str, ...] = ("word",)) -> DataFrame:
    """Occurrences per key; partial aggregation before the shuffle absorbs
    very common words."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("frequency"))


def word_tasks(lines: DataFrame) -> int:
    """How many tasks should share the words of ``lines``: more for more lines, however few
    tasks read them, so that no task's share grows with the corpus."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // TASK_LINES + 1)


def in_pieces(lines: DataFrame, tasks: int) -> DataFrame:
    """The same lines dealt to ``tasks`` tasks, neighbours together.

    A line's words take many times its room.  They wait in memory until their task has sent
    them, so it should have few lines."""
    return lines.repartition(tasks, "poem_id", F.floor(F.col("line_number") / 1024))


def words_by_poem(words: Callable[[DataFrame], DataFrame], lines: DataFrame) -> DataFrame:
    """What ``words`` makes of ``lines``, dealt by poem and word.

    Most words occur once in a poem, so a task that counts by poem and word holds nearly
    every word it gets in memory.  This keeps its share small however many lines there are."""
    tasks = word_tasks(lines)
    return words(in_pieces(lines, tasks)).repartition(tasks, "poem_id", "word")
