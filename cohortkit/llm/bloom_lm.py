"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to powers of ``BASE``.  A pair of level ``q`` is put
into the filter ``q`` times, as (pair, 1) to (pair, q), so probing rising levels until one is
missing gives the rounded count back.  The filter is built in segments by Spark, more of them for a
larger corpus, each from the exact counts of its share of all n-grams, with the same bits an entry
for any corpus: false hits don't grow with it.  Segments are broadcast in rounds of bounded size.  Where there are
several, a task hashes a large block of texts and probes one round after the other, so that
it holds only one in memory.  Of the block it keeps little more than a key for each n-gram: it probes
and scores them a few at a time.

Word-pair probabilities are smoothed towards the word's own frequency with several strengths,
and a text's probability is the average over those strengths and the plain word
frequencies.  Counts of pairs are rounded down, and those of the word before up, so that the words that
can follow one share a probability of 1 at most, but for false hits.  The text so picks what suits it, and can't score much below word
frequencies alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.llm.batches import SLICE_ROWS, source_columns, utf8
from cohortkit.session import stored

BASE = 1.5
SEGMENT_BITS = 8                # 2**8 segments for a small corpus
SEGMENT_TEXT = 4 << 20          # bytes of text for each segment of a large one
PROBES = 4
BITS_PER_ENTRY = 10
ROUND_BYTES = 1 << 25           # segments broadcast and held together; at least one
PROBE_TOKENS = 2_000_000        # probed together where there are several rounds
PROBE_KEYS = 1 << 16            # whose places in the filter are held at once
FREQUENT_WORDS = 200_000        # looked up in the tasks; the rest is joined
STRENGTHS = (2.0, 20.0, 200.0, 2000.0)
# Tokens counted together before their counts are passed on.
BLOCK_TOKENS = 3_000_000
MEMO_WORDS = 300_000
END = np.uint64(xxhash.xxh64_intdigest(b""))


class WordHashes(dict):
    """Hashes of words seen lately, for quick repeats."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def tokens(memo: WordHashes, text: bytes) -> np.ndarray:
    """Hash of each word (ASCII letters lower-cased), then of the end."""
    words = text.lower().split()
    out = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    return np.append(out, END)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Key of each word with the one before it; an end stands before the first."""
    before = np.concatenate(([END], words[:-1]))
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def segment(keys: np.ndarray, bits: int = SEGMENT_BITS) -> np.ndarray:
    """Which of ``2**bits`` segments holds each key."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """Bit of each key's segment, which has ``bits`` of them, for one level and probe."""
    salt = np.uint64(0x9E3779B97F4A7C15 * (level * PROBES + probe) % 2**64)
    return (_mixed(keys + salt) % bits).astype(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits, as bytes, that hold the rounded count of each key."""
    levels = 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)
    size = 8 + int(levels.sum()) * BITS_PER_ENTRY // 8
    bits = np.zeros(size * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = keys[levels >= level]
        for probe in range(PROBES):
            bits[_places(held, level, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


class LogFrequencyFilter:
    """Rounded counts of n-grams, by membership probes."""

    def __init__(self, segments: dict[int, bytes], bits: int = SEGMENT_BITS):
        """``segments`` may be some of the ``2**bits`` segments, if only keys of these are asked for."""
        self.bits, self.first = bits, min(segments, default=0)
        parts = [np.frombuffer(segments.get(i, b"\0"), np.uint8) for i in range(self.first, max(segments, default=0) + 1)]
        self.size = np.array([8 * len(p) for p in parts], np.uint64)
        self.start = (np.cumsum(self.size) - self.size).astype(np.int64)
        self.data = np.concatenate(parts)

    def count(self, keys: np.ndarray) -> np.ndarray:
        found, open_keys, level = np.zeros(len(keys)), np.arange(len(keys)), 0
        place_of = segment(keys, self.bits) - self.first
        # Segments at either end may be missing, as no n-gram fell there.
        known = (place_of >= 0) & (place_of < len(self.size))
        open_keys, key, part = open_keys[known], keys[known], place_of[known]
        start, size = self.start[part], self.size[part]
        while len(open_keys):
            level += 1
            for probe in range(PROBES):
                place = start + _places(key, level, probe, size)
                hit = np.flatnonzero(self.data[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                open_keys, key, start, size = open_keys[hit], key[hit], start[hit], size[hit]
            found[open_keys] = BASE ** (level - 1)
            if level == 120:
                break
        return found


def rounds_of(sizes: dict[int, int]) -> list[tuple[int, int]]:
    """First and last segment of each round, given the bytes of all segments."""
    rounds, held = [], 0
    for part, size in sorted(sizes.items()):
        if rounds and held + size <= ROUND_BYTES:
            rounds[-1], held = (rounds[-1][0], part), held + size
        else:
            rounds, held = [*rounds, (part, part)], size
    return rounds


def following(pair: np.ndarray, word: np.ndarray, before: np.ndarray, own: np.ndarray, strength: float) -> np.ndarray:
    """Probability of a word after another: the pair's count smoothed towards the word's own frequency.

    ``pair`` is rounded down; ``word`` and ``before``, the counts of both words, are rounded up or exact.  A
    pair can't be more frequent than either."""
    return (np.minimum(pair, np.minimum(word, before)) + strength * own) / (before + strength)


def _opened(part: Broadcast) -> LogFrequencyFilter:
    """One of several rounds, read from the worker's disk and not kept by Spark.  With encrypted
    broadcasts there is no such file; Spark then holds all rounds."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


def rounded_counts(rounds: list[tuple[int, int]], filters: list[Broadcast], keys: np.ndarray,
                   bits: int = SEGMENT_BITS) -> np.ndarray:
    """Count of each key.  Equal keys are probed once, and neighbours lie in the same segment."""
    found, order = np.zeros(len(keys)), np.argsort(keys)
    starts = np.array([first << (64 - bits) for first, _ in rounds], np.uint64)
    cuts = [*np.searchsorted(keys, starts, sorter=order).tolist(), len(keys)]

    def probe(ngrams: LogFrequencyFilter, order: np.ndarray) -> None:
        for i in range(0, len(order), PROBE_KEYS):
            at = order[i:i + PROBE_KEYS]
            different, which = np.unique(keys[at], return_inverse=True)
            found[at] = ngrams.count(different)[which]

    for start, stop, held in zip(cuts, cuts[1:], filters):
        if start < stop:
            probe(held.value if len(rounds) == 1 else _opened(held), order[start:stop])
    return found


def _count(batches: Iterator[pa.RecordBatch], bits: int = SEGMENT_BITS) -> Iterator[pa.RecordBatch]:
    """Counts of the words and pairs of a block of texts, packed by segment."""
    memo, held, size = WordHashes(), [], 0

    def packed() -> Iterator[pa.RecordBatch]:
        for pairs in (False, True):
            keys, counts = np.unique(np.concatenate([pair_keys(w) if pairs else w for w in held]), return_counts=True)
            cuts = np.searchsorted(segment(keys, bits), np.arange((1 << bits) + 1)).tolist()
            spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([i for i, _, _ in spans], pa.int32()),
                "pairs": pa.array([pairs] * len(spans), pa.bool_()),
                "keys": pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in spans], pa.binary())})

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            for text in batch.column(0).slice(at, SLICE_ROWS).to_pylist():
                held.append(tokens(memo, text))
                size += len(held[-1])
            if size >= BLOCK_TOKENS:
                yield from packed()
                held, size = [], 0
    if held:
        yield from packed()


def _merge(table: pa.Table) -> pa.Table:
    """Exact counts of one segment's words and pairs: the words' counts and the filter's bits."""
    def total(pairs: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = table.filter(pc.equal(table["pairs"], pairs))
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
        distinct, where = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)

    words, pairs = total(False), total(True)
    bits = build_segment(*(np.concatenate(x) for x in zip(words, pairs)))
    return pa.table({"segment": table["segment"].slice(0, 1), "bits": pa.array([bits.tobytes()], pa.binary()),
                     "words": pa.array([words[0].view(np.int64).tolist()], pa.list_(pa.int64())),
                     "counts": pa.array([words[1].tolist()], pa.list_(pa.int64()))})


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model of the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies
    alone) and ``score`` (by the whole model).  NULL and blank texts hold just the end.
    Repeated rows and rows without an id are scored each for itself.  Without training
    texts every token counts as unknown.  Other columns are not read."""
    spark = docs.sparkSession
    size = training.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    segment_bits = max(SEGMENT_BITS, (size // SEGMENT_TEXT).bit_length())
    counted = (source_columns(training, utf8(text_col).alias("text"))
               .mapInArrow(lambda batches: _count(batches, segment_bits), "segment int, pairs boolean, keys binary, counts binary"))
    model = stored(counted.groupBy("segment").applyInArrow(
        _merge, "segment int, bits binary, words array<long>, counts array<long>"), "ngram-counts")
    known = model.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.counts").alias("c"))
    total, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    mass = total + 0.5 * (distinct + 1)
    frequent = known.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow()
    words = np.append(frequent["word"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(words, kind="stable")
    word_counts = np.append(frequent["c"].to_numpy(), 0).astype(float)[order]
    frequent_words = spark.sparkContext.broadcast((words[order], word_counts))
    rounds = rounds_of(dict(model.select("segment", F.length("bits")).collect()))
    filters = []
    for first, last in rounds:
        bits = model.where(F.col("segment").between(first, last)).select("segment", "bits").toArrow()
        filters.append(spark.sparkContext.broadcast(
            LogFrequencyFilter(dict(zip(bits["segment"].to_pylist(), bits["bits"].to_pylist())), segment_bits)))
        del bits
    block_tokens = PROBE_TOKENS if len(rounds) > 1 else 0
    schema = StructType.fromDDL("doc_id long, n_tokens long, n_frequent long, base double, pairs double, "
                                "rare array<long>, times array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, arrow, held, parts, size = WordHashes(), to_arrow_schema(schema), [], [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            cuts = np.cumsum([len(part) for part in parts])[:-1]
            keys = np.concatenate(parts)
            parts.clear()
            found = rounded_counts(rounds, filters, keys, segment_bits)
            for texts, *ngrams in zip(held, np.split(keys, cuts), np.split(found, cuts)):
                yield pa.RecordBatch.from_pydict(scores(*texts, *ngrams), schema=arrow)
            held.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                ids, texts = (c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)
                lengths, places, keys = looked_up([tokens(memo, text) for text in texts])
                held.append((ids, lengths, places))
                parts.append(keys)
                size += len(places)
                if size >= block_tokens:
                    yield from scored()
                    size = 0
        if held:
            yield from scored()

    def looked_up(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Length of each text, place of each token among the frequent words (the last: none of them),
        and the keys to probe: those of all other words, then of all pairs."""
        words, _ = frequent_words.value
        flat = np.concatenate(each)
        places = np.searchsorted(words, flat)
        rare = words[places] != flat
        places[rare] = len(words) - 1
        return (np.array([len(e) for e in each]), places.astype(np.int32),
                np.concatenate([flat[rare], *map(pair_keys, each)]))

    def scores(ids: list, lengths: np.ndarray, places: np.ndarray, keys: np.ndarray, found: np.ndarray) -> dict:
        words, word_counts = frequent_words.value
        doc, c = np.repeat(np.arange(len(ids)), lengths), word_counts[places]
        rare = c == 0
        per_doc = lambda values: np.bincount(doc, values, len(ids))
        base = per_doc(np.where(rare, 0, np.log10((c + 0.5) / mass)))
        # Within the model, rare words have their rounded counts.
        n_rare = np.count_nonzero(rare)
        c[rare] = found[:n_rare]
        own = (c + 0.5) / mass
        first = np.concatenate(([True], doc[1:] != doc[:-1]))
        ends = word_counts[np.searchsorted(words, END)] if total else 0
        above = np.where(rare, c * BASE, c)
        before = np.where(first, ends, np.concatenate(([0], above[:-1])))
        logs = np.array([per_doc(np.log10(following(found[n_rare:], above, before, own, s))) for s in STRENGTHS])
        top = logs.max(axis=0)
        mixed = top + np.log10((10 ** (logs - top)).mean(axis=0))
        left = [np.unique(part, return_counts=True) for part in
                np.split(keys[:n_rare], np.searchsorted(doc[rare], np.arange(1, len(ids))))]
        return {"doc_id": ids, "n_tokens": lengths.tolist(), "n_frequent": per_doc(~rare).astype(int).tolist(),
                "base": base.tolist(), "pairs": mixed.tolist(), "rare": [w.view(np.int64).tolist() for w, _ in left],
                "times": [n.tolist() for _, n in left]}

    scored = stored(source_columns(docs, F.col(id_col).cast("long"), utf8(text_col)).mapInArrow(run, schema)
                    .withColumn("row", F.monotonically_increasing_id()), "ngram-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
            .select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("n"))
            .join(known, "word", "left").groupBy("row")
            .agg(F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / mass)).alias("rare_base"),
                 F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("n_rare")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    high, low = F.greatest("base_score", "pairs"), F.least("base_score", "pairs")
    return (scored.drop("rare", "times").join(rare, "row", "left").withColumn("base_score", base)
            .select("doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), "base_score",
                    (high + F.log10((1 + F.pow(F.lit(10.0), low - high)) / 2)).alias("score")))
