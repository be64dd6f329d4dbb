"""Column expressions for cleaning and folding text.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation with no Python on the executors.  Regular
expressions use Java syntax (``java.util.regex``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.wordlists import LENGTH_BUCKETS, LONGEST_BUCKET

# Every character Python's str.split() treats as white space: Java's Unicode
# white-space class plus the four ASCII separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Characters a cleaned line must start and end with.  Only ASCII letters and
# digits count, so non-English words at line ends are cut ('été' becomes 't').
ASCII_ALNUM = "a-zA-Z0-9"

# Characters a cleaned title may end with: ASCII letters, digits, space and
# the four curly quotes.
TITLE_END_CLASS = "a-zA-Z0-9 “‘”’"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(c: Column | str, alnum: str = ASCII_ALNUM) -> Column:
    """Delete ASCII double quotes, then keep the span from the first to the
    last character of ``alnum``; '' when there is none, null for null.

    One leftmost match of ``X(?:.*X)?`` is that span: the greedy ``.*`` runs to
    the end and backs off to the last ``X``, so the cost stays linear even on
    lines with long runs of punctuation.
    """
    no_quotes = F.translate(_col(c), '"', "")
    return F.regexp_extract(no_quotes, rf"(?s)[{alnum}](?:.*[{alnum}])?", 0)


def is_clean(c: Column | str) -> Column:
    """Whether ``clean_line`` leaves the line as it is and not empty; null for null."""
    return ~_col(c).contains('"') & _col(c).rlike(rf"(?s)\A[{ASCII_ALNUM}](?:.*[{ASCII_ALNUM}])?\z")


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse each run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_title(c: Column | str) -> Column:
    """Normalize a poem title in eight ordered steps.

    1. collapse white-space runs to one space and trim;
    2. delete ASCII double quotes;
    3. delete one leading run of decimal digits with its dot and the spaces after it;
    4. strip ASCII single quotes at both ends;
    5. if the title ends in a parenthesized group with no inner parentheses,
       set the group aside and trim the rest;
    6. delete one trailing hyphen with the spaces around it;
    7. delete the trailing run of characters other than ASCII letters, digits,
       space and curly quotes;
    8. put the group back after one space.

    There is no final trim, so a title can keep a trailing space or become
    empty, and a second pass can change the result again.
    """
    s = collapse_whitespace(c)
    s = F.translate(s, '"', "")
    s = F.regexp_replace(s, r"^\p{Nd}+\. *", "")
    s = F.btrim(s, F.lit("'"))
    group = F.regexp_extract(s, r"(\([^()]*\)) *\z", 1)
    s = F.when(group != "", F.trim(F.regexp_replace(s, r"\([^()]*\) *\z", ""))).otherwise(s)
    s = F.regexp_replace(s, r" *- *\z", "")
    # The look-behind starts the match only at the start of the final run and
    # the possessive quantifier never backs off, which keeps long runs linear.
    s = F.regexp_replace(s, rf"(?<![^{TITLE_END_CLASS}])[^{TITLE_END_CLASS}]++\z", "")
    return F.when(group != "", F.concat(s, F.lit(" "), group)).otherwise(s)


def fold_name(c: Column | str) -> Column:
    """Fold a name for loose matching: collapse white space, trim, lower-case."""
    return F.lower(collapse_whitespace(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only Unicode white space."""
    col = _col(c)
    return col.isNull() | (F.regexp_replace(col, WHITESPACE_RUN, "") == "")


def length_category(c: Column | str = "line_count") -> Column:
    """Label a poem by its declared line count; the first bound that holds wins,
    and a null count falls into the longest bucket."""
    col = _col(c)
    expr = None
    for bound, label in LENGTH_BUCKETS:
        expr = F.when(col <= bound, label) if expr is None else expr.when(col <= bound, label)
    return expr.otherwise(LONGEST_BUCKET)


def has_ascii_alnum(c: Column | str, alnum: str = ASCII_ALNUM) -> Column:
    """True when the text still holds a letter or digit once double quotes go."""
    return F.regexp_like(F.translate(_col(c), '"', ""), F.lit(f"[{alnum}]"))


def kept_line_count(c: Column | str = "lines") -> Column:
    """How many lines of an array survive cleaning."""
    return F.size(F.filter(_col(c), lambda x: x.isNotNull() & has_ascii_alnum(x))).cast("int")
