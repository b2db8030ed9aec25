"""Scoring documents with a language model smoothed by deleted interpolation.

The model mixes three estimates of a word: its share of what follows the word
before it, its share of all words, and an equal share for every word.  How much
each counts depends on how often the word before was seen, in buckets.  The
weights are learned by expectation-maximisation on held-out counts: every
training word in turn is deleted from the counts and predicted from the rest.

Counts follow the corpus and are never gathered in one place.  Documents are
packed into chunks, which hold each word once and number it.  A chunk asks for
the corpus counts of its different words and pairs, part by part of the hash
range, and the part that adds them up answers in the order of the question.  So
a frequent word costs one entry per chunk, not one per occurrence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_words, mix, read_table, slices, stored

CHUNK_TOKENS, PART_TOKENS = 1_000_000, 2_000_000
#: Hash bytes kept per word and per pair.  A part of the hash range implies the rest.
WORD_BYTES, PAIR_BYTES = 8, 6
#: Context frequencies by powers of two; half-powers of two of the two estimates.
CONTEXTS, STEPS = 40, 80

_END = b"\n"  # ends a text, and precedes its first word; no word contains it
_PACKED = "chunk long, ids array<long>, lengths array<int>, learned array<boolean>, tokens long, vocabulary binary, numbers binary"


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes, the first byte of every value first, then the second, ..."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    flat = pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(flat, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents: their words' hashes once, and every token as a number."""
    ids, lengths, learned, hashes, held = [], [], [], [], 0

    def chunk() -> pa.RecordBatch:
        vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        row = {"chunk": uuid.uuid4().int >> 65, "ids": ids, "lengths": lengths, "learned": learned, "tokens": held,
               "vocabulary": _squeeze(vocabulary), "numbers": _squeeze(numbers.astype(np.uint32))}
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

    for batch in slices(batches, 200):
        for doc, learns, text in zip(batch.column("doc_id").to_pylist(), batch.column("learns").to_pylist(),
                                     binary_values(batch, "text"), strict=True):
            words = (text or b"").lower().split()
            words.append(_END)
            ids.append(doc)
            lengths.append(len(words))
            learned.append(learns)
            hashes.append(hash_words(words))
            held += len(words)
            if held >= CHUNK_TOKENS:
                yield chunk()
                ids, lengths, learned, hashes, held = [], [], [], [], 0
    if ids:
        yield chunk()


def _pairs(vocabulary: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different (word before, word) pairs in hash order, each token's pair, and each token's word before."""
    end = np.searchsorted(vocabulary, hash_words([_END]))
    before = np.concatenate([end, numbers[:-1]])
    pairs, place = np.unique(mix(vocabulary[before] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[numbers]), return_inverse=True)
    return pairs, place, before


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk with its vocabulary, its tokens and whether each token is learned from."""
    for batch in slices(batches, 1):
        row = batch.to_pylist()[0]
        learned = np.repeat(np.array(row["learned"], bool), row["lengths"])
        yield row, _expand(row["vocabulary"], np.uint64), _expand(row["numbers"], np.uint32).astype(np.int64), learned


def _corpus_counts(packed: DataFrame, pairs: bool, parts: int) -> DataFrame:
    """(chunk, part, totals, kinds, tokens): corpus counts of the chunk's words or pairs in one part of the hash range.

    ``kinds`` and ``tokens``, on one row of each part, are the part's different
    words and their occurrences in texts that are learned from.
    """
    width = PAIR_BYTES if pairs else WORD_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vocabulary, numbers, learned in _chunks(batches):
            keys, place = _pairs(vocabulary, numbers)[:2] if pairs else (vocabulary, numbers)
            counts = np.bincount(place[learned], minlength=len(keys)).astype(np.uint32)
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            kept = keys.view(np.uint8).reshape(-1, 8)[:, :width]
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["chunk"]] * len(first), pa.int64()), pa.array(part[first], pa.int64()),
                 pa.array([kept[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([_squeeze(counts[a:b]) for a, b in spans], pa.binary())], ["chunk", "part", "keys", "counts"])

    def answer(part: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, np.uint8).reshape(-1, width) for k in part.column("keys").to_pylist()]
        keys = np.zeros((sum(map(len, asked)), 8), np.uint8)
        keys[:, :width] = np.concatenate(asked)
        kinds, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        counts = np.concatenate([_expand(c, np.uint32) for c in part.column("counts").to_pylist()])
        sums = np.bincount(place, counts, len(kinds)).astype(np.int64)
        ends = np.cumsum([len(k) for k in asked])[:-1]
        totals = [_squeeze(t) for t in np.split(sums[place], ends)]
        once = np.zeros((2, len(totals)), np.int64)
        once[:, 0] = (sums > 0).sum(), sums.sum()
        return pa.table({"chunk": part.column("chunk"), "part": part.column("part"), "totals": pa.array(totals, pa.binary()),
                         "kinds": once[0], "tokens": once[1]})

    return (packed.select("chunk", "lengths", "learned", "vocabulary", "numbers")
            .mapInArrow(ask, "chunk long, part long, keys binary, counts binary")
            .groupBy("part").applyInArrow(answer, "chunk long, part long, totals binary, kinds long, tokens long"))


def _in_order(counts: DataFrame, name: str) -> DataFrame:
    return counts.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias(name))


def _token_counts(row: dict, vocabulary: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token, the corpus counts of its pair, of the word before, and of the word."""
    words, pairs = (np.concatenate([_expand(p["totals"], np.int64) for p in row[k]]) for k in ("word_counts", "pair_counts"))
    _, place, before = _pairs(vocabulary, numbers)
    return pairs[place], words[before], words[numbers]


def _context(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context's frequency: 0, 1, 2-3, 4-7, ..."""
    return np.minimum(np.ceil(np.log2(counts + 1)), CONTEXTS - 1).astype(np.int64)


def _step(share: np.ndarray) -> np.ndarray:
    """0 for no share, else 1 + its distance from 1 in half-powers of two."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, 1 + np.minimum(np.rint(-2 * np.log2(share)), STEPS - 2), 0).astype(np.int64)


def learn_weights(counts: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket, by expectation-maximisation.

    ``counts[c, p, w]`` held-out words had a context in bucket c, and estimates in
    steps p and w.  Every weight starts with one word's worth of evidence.
    """
    share = np.r_[0.0, 2.0 ** (-np.arange(STEPS - 1) / 2)]
    estimates = np.stack(np.broadcast_arrays(share[:, None], share[None, :], np.full((1, 1), uniform)))
    weights = np.full((len(counts), 3), 1 / 3)
    weights[0] = 0.0, 0.5, 0.5  # nothing is known to follow an unseen word
    for context, seen in enumerate(counts):
        for _ in range(rounds):
            parts = weights[context][:, None, None] * estimates
            evidence = (seen * parts / parts.sum(axis=0)).sum(axis=(1, 2)) + (weights[context] > 0)
            weights[context] = evidence / evidence.sum()
    return weights


def score_documents(docs: DataFrame, learns: Column | None = None) -> DataFrame:
    """Log10 probability of every text under the interpolated model, and under a smoothed unigram.

    A text's tokens are its words, with A to Z in lower case, and one end.
    ``learns`` says which documents are learned from; by default, those whose
    doc_id, as text, has a CRC-32 that 10 doesn't divide.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add 0.1
    unigram) and ``score``.  A null or empty text is one end.  A row without doc_id
    is held out.  Repeated rows count each time.  An empty table gives an empty
    result; other columns are ignored.
    """
    if learns is None:
        learns = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    packed = stored(docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns")).mapInArrow(_pack, _PACKED), "model")
    parts = max(1, (packed.agg(F.sum("tokens")).first()[0] or 0) // PART_TOKENS)
    words = stored(_corpus_counts(packed, False, parts), "model")
    vocabulary, total = (v or 0 for v in words.agg(F.sum("kinds"), F.sum("tokens")).first())
    pairs = stored(_corpus_counts(packed, True, parts).drop("kinds", "tokens"), "model")
    counted = packed.join(_in_order(words, "word_counts"), "chunk").join(_in_order(pairs, "pair_counts"), "chunk")
    uniform = 1 / (vocabulary + 1)

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vocabulary, numbers, learned in _chunks(batches):
            pair, before, word = (c[learned] - 1 for c in _token_counts(row, vocabulary, numbers))
            cell = (_context(before) * STEPS + _step(pair / np.maximum(before, 1))) * STEPS + _step(word / max(1, total - 1))
            cells, count = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(count, pa.int64())], ["cell", "n"])

    held_out = np.zeros(CONTEXTS * STEPS * STEPS)
    for cell, n in counted.mapInArrow(hold_out, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        held_out[cell] = n
    weights = learn_weights(held_out.reshape(CONTEXTS, STEPS, STEPS), uniform)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vocab, numbers, _ in _chunks(batches):
            pair, before, word = _token_counts(row, vocab, numbers)
            mixed = weights[_context(before)]
            chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * word / max(1, total) + mixed[:, 2] * uniform
            base = (word + 0.1) / (total + 0.1 * (vocabulary + 1))
            starts = np.r_[0, np.cumsum(row["lengths"])[:-1]]
            known = np.add.reduceat((word > 0).astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array([not x for x in row["learned"]]), pa.array(row["lengths"], pa.int64()),
                 pa.array(known), pa.array([total] * len(starts), pa.int64()), pa.array(np.add.reduceat(np.log10(base), starts)),
                 pa.array(np.add.reduceat(np.log10(chance), starts))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Model scores of all documents, learned from nine tenths of them."""
    return score_documents(read_table(spark, root, "documents"))
