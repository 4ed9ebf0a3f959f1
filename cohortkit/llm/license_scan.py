"""Licence detection by canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the names in their
copyright lines.  After these are normalised, equal licences have equal digests, so a hash join
with the digests of known licences finds them, however many documents there are.  A document can be a
licence as a whole, or name one in a line of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.license_texts import KNOWN_TEXTS, full_texts
from cohortkit.operators.joins import broadcast_if_small

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*+(?:copyright\b|copr\b|\(c\)|©|all rights reserved)(?! (?:notice|holder|owner))[^\n]*+$"
# Spellings that mean the same, first the one replaced.
SPELLINGS = [("licence", "license"), ("sub-license", "sublicense"), ("https:", "http:"), ("non-commercial", "noncommercial"),
             ("merchantibility", "merchantability"), ("favour", "favor"), ("organisation", "organization"),
             ("copyright owner", "copyright holder"), ("&", "and"), ("per cent", "percent")]


def canonical(text: Column) -> Column:
    """Lower case, usual spelling, words parted by one space and non-empty lines by one line break;
    punctuation and copyright lines are gone."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for old, new in SPELLINGS:
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " ")
    return F.trim(F.regexp_replace(text, r" ?\n[ \n]*+", "\n"), F.lit(" \n"))


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.replace(canonical_text, F.lit("\n"), F.lit(" ")), 256)


def scan(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every document.

    ``known`` has columns ``license`` and ``text`` (default: common licences and notices).  Returns
    ``doc_id``, ``text_digest`` (of the canonical text), ``license`` (the document is that
    licence; NULL: none) and ``line_licenses`` (those that a line of it states, sorted).
    NULL, empty and blank texts match nothing.  If two known texts are alike, the first name counts.
    Repeated rows and rows without an id are kept.  Other columns are not read."""
    if known is None:
        known = docs.sparkSession.createDataFrame(KNOWN_TEXTS + full_texts(), "license string, text string")
    names = (known.select("license", canonical(F.col("text")).alias("text")).where("text <> ''")
             .groupBy(_digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        canonical(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    lines = F.array_distinct(F.split("text", "\n"))
    digests = texts.select("doc_id", "row", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _digest(F.col("text")).alias("digest"))),
        F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest"))))).alias("d"))
    return (digests.select("doc_id", "row", "d.*").join(broadcast_if_small(names), "digest", "left")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
                                F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
                                F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses"))
            .drop("row"))
