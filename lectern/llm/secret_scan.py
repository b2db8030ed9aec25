"""Secret scan: known patterns, and strings too random to be words.

Three patterns give the base findings: values assigned to names like ``password``,
access keys, and long runs of hexadecimal digits.  Beyond them, every long string
with digits is read through a sliding window.  The window keeps a count per
character of the string's class, updated for the character that enters and the one
that leaves, and the Shannon entropy follows from those counts.  Strings whose
entropy reaches the class's limit are findings, unless an allow-list names them.

Everything is built from Spark's own functions.  Positions count code points; an
end is the position after the last character.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import read_table

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS_KEY = (r"AKIA[A-Z0-9]+", 0, 20)
HEXADECIMAL = (r"[0-9a-f]+", 0, 24)

#: Strings to read through the window: long, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_EVERY = _DIGITS + _LOWER + _LOWER.upper() + "+/_-"
#: Character classes, the first that fits counts: kind, pattern, alphabet, and bits per character that make a
#: window suspicious.  About 99 of 100 random windows reach the limits of the three classes after the first:
#: 3.41 bits with 36 characters, 3.35 with the 32 of base32, 3.65 with 62 or 64.  Strings in one case with signs
#: are mostly words joined by hyphens, which come close to random windows, so their limit is higher.
CLASSES = (
    ("hexrandom", r"^[0-9a-fA-F]+$", _DIGITS + "abcdef", 3.0),
    ("random", r"^[0-9a-z]+$", _DIGITS + _LOWER, 3.4),
    ("random", r"^[0-9A-Z]+$", _DIGITS + _LOWER.upper(), 3.34),
    ("random", r"^(?=[^A-Z]*[A-Z])[^a-z]*[a-z]", _EVERY, 3.64),
    ("random", r"^", _EVERY, 3.9),
)
_RUN = "(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)"
#: Strings that look random and are not secret: UUIDs, placeholders, counted-up digits, and paths or names
#: whose every part between / _ - is one word or one number.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|dummy|sample|changeme|x{6,}",
    r"(?i)0123456789|1234567890|abcdefghij",
    rf"^[/_-]*+(?:{_RUN}[/_-]++)++{_RUN}?$",
)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the pattern's matches, leftmost first without overlap, whose group is long enough."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["all"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["part"]) >= least, F.concat(found["spans"], F.array(span)))
                        .otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    every = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), every).otherwise(none)


def _hot_range(value: Column, alphabet: str, limit: float) -> Column:
    """(first, last) character, counted from 1, of the windows that reach the entropy limit; null without any.

    With counts c in a window of n characters, the entropy is log2(n) - sum(c log2 c) / n.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    enough = WINDOW * (math.log2(WINDOW) - limit)  # the sum stays below this in a hot window
    # Each character's code beside that of the character that leaves as it enters, as one array to walk along.
    codes = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c))
    steps = F.transform(F.arrays_zip(codes.alias("enters"), F.concat(F.array_repeat(F.lit(-1), WINDOW), codes).alias("leaves")),
                        lambda step, i: F.struct(step["enters"].alias("enters"), step["leaves"].alias("leaves"), (i + 1).alias("done")))

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]

        def term(code: Column, more: int) -> Column:
            return F.get(terms, F.get(state["counts"], code) + more)

        change = (term(enters, 1) - term(enters, 0)
                  - F.when(leaves >= 0, term(leaves, 0) - term(leaves, -1)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        moved = F.struct(counts.alias("counts"), (state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)).alias("sum"))
        # A one-element array names the new state, so that it is worked out once.
        return F.get(F.transform(F.array(moved), lambda now: F.struct(
            now["counts"].alias("counts"), now["sum"].alias("sum"),
            F.when((step["done"] >= WINDOW) & (now["sum"] <= enough), F.struct(
                F.coalesce(state["hot"]["first"], step["done"] - WINDOW + 1).alias("first"), step["done"].alias("last")))
            .otherwise(state["hot"]).alias("hot"))), F.lit(0))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("struct<first:int,last:int>").alias("hot"))
    return F.aggregate(F.slice(steps, F.lit(1), F.length(value)), start, slide, lambda state: state["hot"])


def _random_strings(text: Column, allowed: tuple[str, ...], rank: int) -> Column:
    """Spans of the hot windows of every candidate string that the allow-list doesn't name."""

    def of_class(span: Column, place: int) -> Column:
        kind, _, alphabet, limit = CLASSES[place]
        value = F.lower(span["value"]) if alphabet == alphabet.lower() else span["value"]
        # A one-element array names the range, so that it is worked out once.
        return F.get(F.transform(F.array(_hot_range(value, alphabet, limit)), lambda hot: F.when(hot.isNotNull(), F.struct(
            (span["start"] + hot["first"] - 1).alias("start"), F.lit(rank + place).alias("rank"),
            (span["start"] + hot["last"]).alias("end"), F.lit(kind).alias("kind"), span["value"].alias("value")))), F.lit(0))

    def judge(span: Column) -> Column:
        found = F.lit(None)
        for place, (_, pattern, _, _) in reversed(list(enumerate(CLASSES))):
            found = F.when(span["value"].rlike(pattern), of_class(span, place)).otherwise(found)
        return found if not allowed else F.when(~span["value"].rlike("|".join(f"(?:{p})" for p in allowed)), found)

    spans = F.transform(_matches(text, CANDIDATE, 0, WINDOW, "candidate", 0), judge)
    return F.filter(spans, lambda s: s.isNotNull())


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets in every text.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access`` and
    ``n_hex`` (base findings by pattern), ``base_sha256`` (of the base findings as
    kind:start:end, comma-joined), ``spans`` (all findings written likewise), ``n_random``
    (strings found by entropy outside base findings) and ``findings`` (array of start, end
    and kind, in order).

    Null and empty texts have no findings.  Repeated rows are scanned each.  An empty
    table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumns({
        "assign": _matches(F.col("text"), *ASSIGNED, "assign", 0),
        "access": _matches(F.col("text"), *ACCESS_KEY, "access", 1),
        "hex": _matches(F.col("text"), r"[0-9a-f]{%d,}" % HEXADECIMAL[2], *HEXADECIMAL[1:], "hex", 2),
        "random": F.when(F.col("text").rlike(CANDIDATE), _random_strings(F.col("text"), allowed, 3)).otherwise(F.array().cast(_SPANS)),
    })
    base = found.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    new = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] <= r["start"]) & (b["end"] >= r["end"])))
    every = base.withColumn("random", new).withColumn("every", F.array_sort(F.concat("base", "random")))
    size = {f"n_{k}": F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "random")}
    random = size.pop("n_random")
    return every.select("doc_id", *size.values(), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("every")).alias("spans"), random,
                        F.transform("every", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("findings"))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, root, "documents")).drop("findings")
