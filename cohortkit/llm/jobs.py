"""Jobs that apply each operator, with its production settings, to a whole table.

Each takes the session and the folder with the source tables, like the jobs in
:mod:`cohortkit.plans`.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import bloom_lm, byte_bpe, license_scan, page_text, personal_data, quality
from cohortkit.llm.embedding_dedup import near_duplicate_vectors
from cohortkit.llm.exact_dedup import deduplicate
from cohortkit.llm.packing import pack
from cohortkit.llm.simhash_dedup import near_duplicate_classes
from cohortkit.sources.tables import read_table

# What exact_duplicates returns, in DuckDB's SQL.
EXACT_DUPLICATES_SQL = (files("cohortkit.llm") / "exact_duplicates.sql").read_text(encoding="utf-8")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual byte-level BPE and decode it again:
    number of ids, and digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, root, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-copies of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_classes(read_table(spark, root, "documents"), words_per_shingle=4, max_distance=4)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with cosine 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"), least_cosine=0.95)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, similar documents together."""
    return sequences(read_table(spark, root, "documents"))


def sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the English byte-level BPE; each piece's ids as a checksum."""
    pieces = pack(docs, byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken"), end_id=1, sequence_length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules find, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_spans(docs, personal_data.train(docs))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    sure = F.filter("spans", lambda s: s.by_rule)
    kinds = F.transform(sure, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality of every document, and whether it stays."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", quality.quality(model).alias("score"))
    return scored.select("doc_id", F.col("score.content").alias("content_score"),
                         F.col("score.metadata").alias("metadata_score"), F.col("score.both").alias("quality"),
                         quality.is_good(F.col("score")).alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by an n-gram model that hasn't seen one fifth of them."""
    docs = read_table(spark, root, "documents")

    def held_out(doc_id: str) -> F.Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1

    scores = bloom_lm.score(docs, docs.where(~held_out("doc_id")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents are or state."""
    return license_scan.scan(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Copies of every document that differ in white space only, and which of them stays."""
    return deduplicate(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
