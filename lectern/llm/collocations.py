"""Phrases whose words keep company more often than chance, per language.

1. Every phrase becomes a 48-bit key, and each range of keys is summarised on its
   own.  A Misra-Gries summary holds a bounded number of counters; when more
   are needed, all shrink by the same amount.  With more counters than the range's
   mass divided by the threshold, no frequent phrase can vanish, and summaries of
   parts of the text merge without losing that guarantee.
2. A second pass counts exactly the phrases that survive, and only those are
   shuffled as text.
3. A phrase is scored at its weakest cut: how many times more often the two parts
   meet than if they were independent.

A phrase that fills a large part of the corpus is one counter per chunk of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_words, mix, read_table, slices

#: Occurrences that make a phrase frequent, words of the longest phrase, and phrases reported per language.
LEAST, LONGEST, TOP = 100, 5, 2000
#: A phrase is left out if this share (in percent) of its occurrences or more lies inside one longer phrase.
CONTAINED = 100
#: Words that a task unpacks before it writes out their phrases.
CHUNK_WORDS = 500_000
#: Different phrases that a task counts before it hands them on.
HELD_PHRASES = 400_000
#: Occurrences of phrases in a range of keys, roughly.
RANGE_PHRASES = 10_000_000
#: Keys in the filter of a second pass; if there are more, further passes take them.
FILTER_KEYS, BITS_PER_KEY, PROBES = 8_000_000, 16, 4

#: Shares into which a language's phrases are dealt.
SHARES = 64

_BREAK = b"\xff"  # occurs in no UTF-8 text
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_CUT = bytes.maketrans(_PIECE_ENDS, _BREAK * len(_PIECE_ENDS))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PROBE = np.uint64(0xC2B2AE3D27D4EB4F)


class Chunk:
    """Words of many texts in a row, with breaks between pieces and texts."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self.lengths: list[int] = []
        self.langs: list[bytes] = []

    def add(self, text: bytes | None, lang: bytes) -> None:
        words = (text or b"").lower().translate(_CUT).replace(_BREAK, b" \xff ").split()
        words.append(_BREAK)
        self.words += words
        self.lengths.append(len(words))
        self.langs.append(lang)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length: the places where phrases of that length start, and their 64-bit keys."""
        hashes = hash_words(self.words)
        ends = np.cumsum(hashes == hash_words([_BREAK])[0])
        salts = np.repeat(hash_words(self.langs), self.lengths)
        keys = hashes
        for n in range(1, longest + 1):
            if n > 1:
                keys = keys[:-1] * _STEP + hashes[n - 1:]
            # A break itself counts as an end, so a phrase may neither hold nor start at one.
            before = np.concatenate([[0], ends[:-1]])[:len(keys)]
            starts = np.flatnonzero(ends[n - 1:] == before)
            yield n, starts, mix(mix(keys[starts]) ^ salts[starts])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The texts of all batches, some hundred thousand words at a time; a text is never split."""
    chunk = Chunk()
    for batch in slices(batches, 100):
        for text, lang in zip(binary_values(batch, "text"), binary_values(batch, "lang"), strict=True):
            chunk.add(text, lang)
            if len(chunk.words) >= CHUNK_WORDS:
                yield chunk
                chunk = Chunk()
    if chunk.words:
        yield chunk


def planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, lowest bytes of all first: high bytes that are zero are left out."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    rows = np.frombuffer(data, np.uint8).reshape(-1, count)
    out[:, :len(rows)] = rows.T
    return out.view("<u8").ravel()


class Summary:
    """Misra-Gries counters of one range of keys.

    ``error`` is how much every counter has shrunk at most.  It stays below half the
    threshold: where the mass calls for more counters, the capacity doubles instead.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.error = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Merge what waits, and shrink all counters if there are too many."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        while len(keys) > self.capacity:
            place = len(keys) - self.capacity - 1
            by = int(np.partition(counts, place)[place])
            if 2 * (self.error + by) >= self.least:
                self.capacity *= 2
                continue
            self.error += by
            keys, counts = keys[counts > by], counts[counts > by] - by
        self.keys, self.counts = keys, counts

    def survivors(self) -> np.ndarray:
        """Keys that may have reached the threshold: all that did, and few others."""
        self.settle()
        return self.keys[self.counts + self.error >= self.least]


def frequent_keys(docs: DataFrame, least: int, longest: int, range_phrases: int) -> DataFrame:
    """The keys of all phrases that occur ``least`` times or more, among few others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(longest * size / 6 / range_phrases))  # a word takes some six bytes

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            keys = np.concatenate([k >> np.uint64(16) for _, _, k in chunk.phrases(longest)])
            keys, counts = np.unique(keys, return_counts=True)
            place = ((keys >> np.uint64(16)) * np.uint64(ranges)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(keys)])
            parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True)) if len(keys) else []
            for some in (parts[i:i + 256] for i in range(0, len(parts), 256)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(place[a]) for a, _ in some], pa.int64()), pa.array([b - a for a, b in some], pa.int64()),
                     pa.array([int(keys[a]) for a, _ in some], pa.int64()),
                     pa.array([planes(np.diff(keys[a:b], prepend=keys[a])) for a, b in some], pa.binary()),
                     pa.array([planes(counts[a:b]) for a, b in some], pa.binary())],
                    ["range", "n", "first", "steps", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(max(1024, 4 * range_phrases // least), least)
        for batch in batches:
            for n, first, steps, counts in zip(*(batch.column(c).to_pylist() for c in ("n", "first", "steps", "counts")), strict=True):
                summary.merge(np.cumsum(from_planes(steps, n)) + np.uint64(first), from_planes(counts, n).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().astype(np.int64))], ["key"])

    return (docs.mapInArrow(summarise, "range long, n long, first long, steps binary, counts binary")
            .groupBy("range").applyInArrow(merge, "key long"))


def _probe(keys: np.ndarray, k: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The k-th place of each key in a filter: the word, and the bit as a mask."""
    place = mix(keys * _PROBE + np.uint64(k)) % np.uint64(64 * words)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def key_filter(keys: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of at most FILTER_KEYS keys, as 64-bit words."""
    words = max(1, count * BITS_PER_KEY // 64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(words, np.uint64)
        for batch in batches:
            for k in range(PROBES):
                np.bitwise_or.at(bits, *_probe(batch.column("key").to_numpy(zero_copy_only=False).astype(np.uint64), k, words))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].view(np.int64))], ["word", "bits"])

    rows = keys.mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(words, np.int64)
    out[rows["word"]] = rows["bits"]
    return out.view(np.uint64)


def count_phrases(docs: DataFrame, wanted: np.ndarray, low: int, high: int, longest: int) -> DataFrame:
    """(lang, phrase, n_words, n): counts of the phrases that pass the filter, keys from ``low`` up to ``high``.

    The first range of keys also counts all words of each language, as phrase '' of no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts by 64-bit key, or by language for all its words, and what each key stands for.
        held: dict[int | bytes, int] = {}
        named: dict[int | bytes, tuple[bytes, bytes, int]] = {}
        for chunk in chunks(batches):
            owners = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
            for n, starts, keys in chunk.phrases(longest):
                if n == 1 and low == 0:
                    seen = np.bincount(owners[starts], minlength=len(chunk.langs)).tolist()
                    for lang, k in zip(chunk.langs, seen, strict=True):
                        held[lang] = held.get(lang, 0) + k
                        named[lang] = (lang, b"", 0)
                short = keys >> np.uint64(16)
                left = np.flatnonzero((short >= np.uint64(low)) & (short < np.uint64(high)))
                for k in range(PROBES):  # each probe looks only at what the ones before let through
                    word, bit = _probe(short[left], k, len(wanted))
                    left = left[wanted[word] & bit != 0]
                found, first, seen = np.unique(keys[left], return_index=True, return_counts=True)
                for key, place, k in zip(found.tolist(), starts[left[first]].tolist(), seen.tolist(), strict=True):
                    if key in held:
                        held[key] += k
                    else:
                        held[key] = k
                        named[key] = (chunk.langs[owners[place]], b" ".join(chunk.words[place:place + n]), n)
            if len(held) > HELD_PHRASES:
                yield counted(held, named)
                held, named = {}, {}
        yield counted(held, named)

    def counted(held: dict, named: dict) -> pa.RecordBatch:
        langs, phrases, lengths = zip(*named.values(), strict=True) if named else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.binary()), pa.array(phrases, pa.binary()), pa.array(lengths, pa.int32()),
                                           pa.array(held.values(), pa.int64())], ["lang", "phrase", "n_words", "n"])

    return (docs.mapInArrow(count, "lang binary, phrase binary, n_words int, n long")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, range_phrases: int = RANGE_PHRASES,
                     filter_keys: int = FILTER_KEYS) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words with ``least`` occurrences in their language.

    ``docs`` has text and lang.  Returns ``lang``, ``phrase``, ``n_words`` and ``n``, and for each
    language a row with an empty phrase of 0 words that counts all its words.
    """
    keys = frequent_keys(docs, least, longest, range_phrases).checkpoint()
    found = keys.count()
    passes = max(1, math.ceil(1.25 * found / filter_keys))  # keys spread evenly, so a range never overfills
    counted = None
    for i in range(passes):
        low, high = (j * 2**48 // passes for j in (i, i + 1))
        part = keys.where(F.col("key").between(low, high - 1)) if passes > 1 else keys
        counts = count_phrases(docs, key_filter(part, math.ceil(found / passes)), low, high, longest)
        counted = counts if counted is None else counted.unionByName(counts)
    return (counted.where((F.col("n") >= least) | (F.col("n_words") == 0))
            .select(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"), "n_words", "n"))


def score_phrases(counts: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """Score the phrases of two words or more in ``counts`` (see ``frequent_phrases``) at their weakest cut.

    Returns lang, phrase, a (its count), l and r (counts of the parts), n (words of the language)
    and score = floor(1000 a n / (l r)), in decimals of 38 digits.  Phrases that lie inside a longer
    one in ``contained`` % of their occurrences or more are left out.
    """
    # One copy of a language's size for each share of its phrases, as one language may have most of them.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES)).alias("share")
    sizes = (counts.where("n_words = 0").select("lang", F.col("n").alias("words"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    parts = counts.where("n_words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    tokens = F.split("phrase", " ")

    def piece(start, length):
        return F.array_join(F.slice(tokens, start, length), " ")

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumns({"head": piece(F.lit(1), F.col("k")), "tail": piece(F.col("k") + 1, F.col("n_words") - F.col("k"))})
            .join(parts.withColumnsRenamed({"part": "head", "part_n": "l"}), ["lang", "head"])
            .join(parts.withColumnsRenamed({"part": "tail", "part_n": "r"}), ["lang", "tail"])
            .withColumn("share", share).join(sizes, ["lang", "share"]))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "words", "l", "r")}
    cuts = cuts.withColumns({"over": 1000 * (exact["a"] * exact["words"]), "under": exact["l"] * exact["r"]}).withColumn("score", F.expr("over div under"))
    scored = (cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # A longer phrase holds a phrase as often as the phrase between them does at most: one more word is enough.
    inside = (phrases.where("n_words > 2")
              .select("lang", F.explode(F.array(piece(F.lit(1), F.col("n_words") - 1), piece(F.lit(2), F.col("n_words") - 1))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))).drop("longer"))


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, contained: int = CONTAINED, **sizes) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Letters A to Z are lower-cased.  Texts are cut into pieces at line ends and at . , ; : ! ?, and
    phrases lie within pieces.  Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go by the larger count, then by the phrase's bytes.

    A null language counts as 'und'; null and empty texts have no phrases; repeated rows
    count each.  An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    scored = score_phrases(frequent_phrases(texts, least, longest, **sizes).checkpoint(), contained)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of many shares of a language, then the best of those.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_collocations(read_table(spark, root, "documents"))
