"""Load jobs: catalogs, the lookup log, merging a batch, and the full ingest.

``ingest_corpus`` runs the whole load in order: classify every looked-up seq,
add new catalog authors, add accepted poems and their lines, clean titles and
lines, and store the result and a rejects table as one new corpus version.  The
version holds the new and changed rows and shares all others with the one it was
loaded into.  It never writes over that version, so a failed run leaves it intact,
and loading the same batch into the new version adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean_line, kept_line_count
from quire.operators import cleaning, merge
from quire.operators import responses as rs
from quire.plans import report
from quire.sources import catalogs, fetch
from quire.sources.corpus import Corpus, open_corpus
from quire.sources.storage import write_version
from quire.sources.versions import CorpusWriter, unclean_lines


def read_author_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalogs.read_author_catalog(open_corpus(spark, path).author_catalog)


def read_title_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalogs.read_title_catalog(open_corpus(spark, path).title_catalog)


def fetch_poems(spark: SparkSession, path: str) -> DataFrame:
    """Look up every catalog title, answered from the recorded lookup log of
    the corpus folder, and write the lookups as a new version.  With a live
    service, pass ``fetch.http_transport(url)`` to ``fetch.fetch_poems``."""
    c = open_corpus(spark, path)
    return write_version(fetch.replay_lookups(c.title_catalog, c.responses), "lookups")


def dedupe_responses(spark: SparkSession, path: str) -> DataFrame:
    return rs.dedupe_responses(open_corpus(spark, path).responses)


def parse_poem_responses(spark: SparkSession, path: str) -> DataFrame:
    return rs.parse_poem_responses(open_corpus(spark, path).responses)


def classify_responses(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return rs.classify_responses(c.responses, c.author_catalog, c.authors, c.poems)


def multi_match_titles(spark: SparkSession, path: str) -> DataFrame:
    return rs.multi_match_titles(open_corpus(spark, path).responses)


def unknown_authors(spark: SparkSession, path: str) -> DataFrame:
    c = open_corpus(spark, path)
    return rs.unknown_authors(c.responses, c.author_catalog, c.authors)


def merge_authors(spark: SparkSession, path: str) -> DataFrame:
    """Store the new catalog authors as a new version of the table; return them."""
    c = open_corpus(spark, path)
    out = CorpusWriter(spark, "authors")
    new = write_version(merge.merge_authors(c.author_catalog, c.authors), "new_authors")
    out.change("authors", c, new)
    out.finish()
    return new


def _added_poems(c: Corpus) -> DataFrame:
    # Stored first, so that each reply is decoded once.
    classified = write_version(rs.classify(c.responses, c.author_catalog, c.authors, c.poems), "load_outcomes")
    names = merge.author_ids(c.author_catalog, c.authors)
    return merge.new_poems(classified, names, c.poems)


def merge_poems(spark: SparkSession, path: str) -> DataFrame:
    """Store the accepted poems as a new version of the table; return the whole table."""
    c = open_corpus(spark, path)
    out = CorpusWriter(spark, "poems")
    out.change("poems", c, _added_poems(c).select(*c.poems.columns))
    return out.finish().poems


def append_lines(spark: SparkSession, path: str) -> DataFrame:
    """Store the lines of the accepted poems as a new version of poem_lines, next to
    the files of the stored lines; return them as received, numbered by position."""
    c = open_corpus(spark, path)
    staged = write_version(_added_poems(c), "added_poems")
    lines = write_version(merge.new_lines(staged, c.lines), "added_lines")
    out = CorpusWriter(spark, "poem_lines")
    out.change("poem_lines", c, lines.drop("seq"))
    out.finish()
    return lines.select("seq", "line_number", "line_content")


@dataclass
class IngestResult:
    """One load: the new corpus version, and what the batch did."""

    corpus: Corpus
    rejects: DataFrame
    title_report: DataFrame
    accepted: DataFrame


def ingest(
    batch: Corpus, stored: Corpus | None = None, title_mode: str = "abort", root: str | None = None, kind: str = "corpus"
) -> IngestResult:
    """Load the lookups of ``batch`` into the corpus ``stored`` (by default the
    tables beside the lookups) and store the result as one new version.

    The version holds authors, poems, poem_lines and the stop words, so every
    analysis runs on its folder, and the rejects with their reasons.  ``title_mode`` is
    that of ``clean_titles``, or ``keep`` to leave all titles as they are.  Stored lines
    are cleaned once; later loads neither read nor write them for it."""
    stored = stored or batch
    out = CorpusWriter(batch.spark, kind, root=root)
    classified = write_version(
        rs.classify(batch.responses, batch.author_catalog, stored.authors, stored.poems), "load_outcomes", root
    )
    rejects = out.write(
        "rejects", classified.filter(F.col("outcome") != "accepted").select("seq", "request_title", "outcome")
    )

    authors = out.change("authors", stored, merge.merge_authors(batch.author_catalog, stored.authors))
    names = authors.groupBy("author_name").agg(F.min("author_id").alias("author_id"))

    added = write_version(merge.new_poems(classified, names, stored.poems), "added_poems", root)
    titles = _load_poems(out, stored, added.select(*stored.poems.columns), title_mode)

    lines, unclean = cleaning.clean_lines(merge.new_lines(added, stored.lines).drop("seq")), unclean_lines(stored)
    if unclean is None:
        out.change("poem_lines", stored, lines, cleaned=True)
    else:
        # Cleaned once; both the rows to write and the ids that they replace come from here.
        cleaned = unclean.withColumns({"_old": F.col("line_content"), "line_content": clean_line("line_content")})
        changed = cleaned.filter("_old IS NULL OR line_content = '' OR line_content <> _old").drop("_old")
        changed = write_version(changed, "cleaned_lines", root)
        out.change("poem_lines", stored, lines.unionByName(changed.filter("line_content <> ''")), changed, cleaned=True, cleaner=True)
    out.keep(batch, "stop_words")

    accepted = out.write(
        "accepted",
        added.select(
            "seq",
            "source_title",
            F.col("author").alias("author_name"),
            "line_count",
            kept_line_count("lines").alias("lines_kept"),
        ),
    )
    return IngestResult(out.finish(), rejects, titles, accepted)


def _load_poems(out: CorpusWriter, stored: Corpus, added: DataFrame, title_mode: str) -> DataFrame:
    """Store the added poems and the renamed ones; return what became of the titles
    that the cleaner would change."""
    if title_mode == "keep":
        out.change("poems", stored, added)
        return added.sparkSession.createDataFrame([], "poem_id long, old_title string, new_title string, status string")
    merged = merge.merge_poems(stored.poems, added)
    titles = out.write("title_report", cleaning.clean_titles(merged, title_mode).filter("status <> 'unchanged'"))
    renamed = titles.filter("status = 'renamed'")
    rows = cleaning.renamed_poems(merged, renamed).unionByName(added.join(renamed, "poem_id", "left_anti"))
    out.change("poems", stored, rows, renamed.join(added, "poem_id", "left_anti"))
    return titles


def ingest_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Load the batch in ``path`` and return one row per accepted seq."""
    return ingest(open_corpus(spark, path)).accepted


def load_and_report(spark: SparkSession, path: str) -> DataFrame:
    """Load the batch in ``path``, then report on the stored result: the
    sections of ``corpus_report`` and the sizes of the three tables."""
    loaded = ingest(open_corpus(spark, path)).corpus
    return report.report(loaded).unionByName(report.table_sizes(loaded))
