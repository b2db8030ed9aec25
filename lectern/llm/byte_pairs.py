"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Merging a word pair by pair is exact but slow, so most words never undergo it:

1. Speculate: a word is cut greedily into the longest tokens that fit.
2. Verify: a cut is what merging gives if merging the text of every two
   neighbouring tokens leaves those two.  Tokens are undone merge by merge at
   their common border, latest first, for all pairs of a batch at once; the pair
   falls apart if an earlier merge would have crossed the border.
3. Only words with a failing pair are merged by rule.

Words are normalised and split as the file prescribes, and each distinct word is
encoded once per task.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.words import read_table, slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: Distinct words that a task remembers, and the longest of them in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 64

_NEVER = np.int64(2**62)
#: Stands for the end of a word inside tokens; no byte is written as a space.
_END = " "
#: Texts of these characters alone split the same in every version of Unicode.
_STABLE = regex.compile(r"[\x00-ͯ]*")


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes of Latin-1 stand for themselves, the others in turn for U+0100 and on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTERS = dict(enumerate(_byte_letters()))


class Vocabulary:
    """Tokens and merges of a tokenizer file, as tables that travel to the executors."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not end or spec["decoder"] or spec["post_processor"]:
            raise ValueError("not a vocabulary of byte pairs with word ends")
        self.definition = definition
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in [*model["vocab"].items(), *self.special.items()]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        size = max(self.names) + 1

        ids = {name[:-len(end)] + _END if name.endswith(end) and name != end else name: i for name, i in model["vocab"].items()}
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        left, right = (np.array([model["vocab"][p[side]] for p in pairs], np.int64) for side in (0, 1))
        made = np.array([model["vocab"][a + b] for a, b in pairs], np.int64)
        self.size = size
        order = np.argsort(left * size + right)
        self.keys, self.ranks, self.results = (left * size + right)[order], order.astype(np.int64), made[order]
        self.made_at, self.first, self.last = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made_at[made], self.first[made], self.last[made] = np.arange(len(made)), left, right
        self.merges = {(a, b): (rank, t) for rank, (a, b, t) in enumerate(zip(left.tolist(), right.tolist(), made.tolist(), strict=True))}

        # Greedy cuts use only tokens that merging their own text gives.  A token that
        # several merges make, or that is made before its parts, has no single history.
        sound = np.ones(size, bool)
        sound[np.flatnonzero(np.bincount(made, minlength=size) > 1)] = False
        now = np.arange(len(made))
        sound[made] &= (self.made_at[left] < now) & (self.made_at[right] < now) & self.stay_apart(left, right, 2 * now)
        for a, b, t in zip(left.tolist(), right.tolist(), made.tolist(), strict=True):
            sound[t] &= sound[a] and sound[b]
        self.ids = ids
        self.greedy = {name: i for name, i in ids.items() if sound[i]}
        #: Length of the longest token with the same first two characters.
        self.reach: dict[str, int] = {}
        for name in self.greedy:
            self.reach[name[:2]] = max(len(name), self.reach.get(name[:2], 1))

    def stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """For pairs of neighbouring tokens, whether no merge crosses their border.

        Merges happen in order of rank, equal ones from left to right.  Twice its rank
        is a merge's time, and the half step after it lets a crossing merge of equal
        rank win over one to its right.
        """
        apart, where = np.ones(len(left), bool), np.arange(len(left))
        until = np.full(len(left), _NEVER) if before is None else before
        while len(where):
            key = left * self.size + right
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            crossed = (self.keys[place] == key) & (2 * self.ranks[place] < until)
            apart[where[crossed]] = False
            latest = np.maximum(self.made_at[left], self.made_at[right])
            go_on = ~crossed & (latest >= 0)
            where, left, right, latest = where[go_on], left[go_on], right[go_on], latest[go_on]
            undo_right = self.made_at[right] == latest
            until = 2 * latest + undo_right
            left, right = np.where(undo_right, left, self.last[left]), np.where(undo_right, self.first[right], right)
        return apart

    def cut(self, word: str) -> list[int]:
        """The longest tokens that fit, from left to right."""
        tokens, start = [], 0
        while start < len(word):
            stop = min(len(word), start + self.reach.get(word[start:start + 2], 1))
            # The end of a word belongs to its last character.
            while (token := self.greedy.get(word[start:stop])) is None or stop == len(word) - 1:
                stop -= 1
            tokens.append(token)
            start = stop
        return tokens

    def merge(self, word: str) -> list[int]:
        """Tokens after merging by rule: always the pair of lowest rank, the leftmost of equal ones."""
        units = [*word[:-2], word[-2:]]
        tokens = [self.ids[u] for u in units]
        after, ahead = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        due: list[tuple[int, int, int, int, int]] = []

        def look(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(tokens) and (found := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(due, (found[0], i, tokens[i], tokens[j], found[1]))

        for i in range(len(tokens)):
            look(i)
        while due:
            _, i, a, b, made = heapq.heappop(due)
            if tokens[i] != a or (j := after[i]) >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[i] < len(tokens):
                ahead[after[i]] = i
            look(ahead[i])
            look(i)
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word: cut greedily, and merged by rule where the cut doesn't hold."""
        spelled = [w.encode().decode("latin-1").translate(_LETTERS) + _END for w in words]
        cuts = [self.cut(w) for w in spelled]
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        tokens = np.fromiter((t for c in cuts for t in c), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(cuts)), lengths)
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        for i in np.unique(owner[pairs[~self.stay_apart(tokens[pairs], tokens[pairs + 1])]]).tolist():
            cuts[i] = self.merge(spelled[i])
        return cuts


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> Vocabulary:
    """The vocabulary file in ``folder``; by default, where TOKENIZER_DIR points."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def text_splitter(vocabulary: Vocabulary):
    """A function from a text to its words, with special tokens as their ids."""
    words = regex.compile(vocabulary.pattern)
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    rules: list[Tokenizer] = []

    def split_plain(text: str) -> list[str]:
        if _STABLE.fullmatch(text):
            return words.findall(unicodedata.normalize("NFC", text).lower())
        if not rules:
            rules.append(Tokenizer.from_str(vocabulary.definition))
        text = rules[0].normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in rules[0].pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str | int]:
        if special is None or not special.search(text):
            return split_plain(text)
        parts = special.split(text)
        return [w for i, part in enumerate(parts) for w in ([vocabulary.special[part]] if i % 2 else split_plain(part))]

    return split


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text as tokens: the key and ``tokens``, unsigned 32-bit integers in little-endian order.

    Special tokens written out in a text become their own ids; none are added.
    Null and empty texts have no tokens.  Repeated rows are encoded each; an empty
    table gives an empty result; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = text_splitter(vocabulary), {}
        for batch in slices(batches):
            texts = [split(t or "") for t in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known = {}
            new = list({w for words in texts for w in words}.difference(known))
            plain = [w for w in new if isinstance(w, str)]
            found = {w: np.array(tokens, "<u4").tobytes() for w, tokens in zip(plain, vocabulary.encode_words(plain), strict=True)}
            found |= {w: np.array([w], "<u4").tobytes() for w in new if isinstance(w, int)}
            known |= found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b"".join(map(known.__getitem__, words)) for words in texts], pa.binary())], ["key", "tokens"])
            for word in found:
                if isinstance(word, str) and len(word) > REMEMBERED_LENGTH:
                    del known[word]

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, f"key {kind}, tokens binary").withColumnRenamed("key", key))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", readable: bool = False) -> DataFrame:
    """The key, ``tokens`` and ``decoded``: the tokens' names, joined by one space.

    With ``readable``, bytes and word ends are written out instead, so that the
    words of the normalised text come back, each followed by a space.  Ids that the
    vocabulary lacks are left out; null tokens give an empty text.
    """
    names = {i: name.encode() for i, name in vocabulary.names.items()}
    if readable:
        byte_of = {letter: bytes([b]) for b, letter in _LETTERS.items()} | {_END: b" "}
        names = {i: b"".join(map(byte_of.__getitem__, name)) for name, i in vocabulary.ids.items()}
        names |= {i: name.encode() + b" " for name, i in vocabulary.special.items()}
    names = [names.get(i) for i in range(vocabulary.size)]
    between = b"" if readable else b" "

    def name_all(tokens: bytes | None) -> bytes:
        ids = np.frombuffer(tokens or b"", "<u4")
        found = list(map(names.__getitem__, ids[ids < len(names)].tolist()))
        return between.join(found if None not in found else [n for n in found if n is not None])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array(map(name_all, batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["key", "tokens", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return (encoded.select(F.col(key).alias("key"), "tokens").mapInArrow(decode, f"key {kind}, tokens binary, decoded binary")
            .select(F.col("key").alias(key), "tokens", F.col("decoded").cast("string").alias("decoded")))


def byte_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of every document's tokens and of the text they decode to."""
    vocabulary = load_vocabulary()
    decoded = decode_tokens(encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
