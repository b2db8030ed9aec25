"""People registered twice despite typing errors, found by probabilistic record linkage.

Registrations that agree on one of a few keys are compared.  The keys survive common slips:
digits in another order leave their sorted digits the same, two wrong digits leave a third of
a tax number as it was, and a letter left out of a first name leaves its later words and its
first or last two letters.  Each key joins enough of these to stay rare among millions of
people, so that strangers seldom share one.  A pair's name, birth date and tax number each agree
fully, nearly or not at all.  How often each happens between strangers is counted on pairs
formed at random; how often between registrations of one person is learned from the compared
pairs by expectation-maximisation, which needs only the 27 counts of the possible outcomes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("name", "birth_date", "cpf")
ROUNDS = 200


def _sorted_digits(c: str) -> Column:
    return F.array_join(F.array_sort(F.regexp_extract_all(c, F.lit("[0-9]"), F.lit(0))), "")


def _with_keys(people: DataFrame) -> DataFrame:
    """Adds ``keys``, on which two registrations of one person are likely to agree; those with missing values are left out."""
    # A number of one repeated digit is a placeholder that many people share.
    digits = {f"_{c}": F.when(~F.col(f"_{c}").rlike(r"^(\d?)\1*$"), F.col(f"_{c}")) for c in ("cpf", "birth_date")}
    parts = (people.withColumns({"_words": F.split(F.lower(F.trim("name")), r"\s+"), "_number": F.regexp_replace("cpf", "[^0-9]", ""),
                                 "_cpf": _sorted_digits("cpf"), "_birth_date": _sorted_digits("birth_date")})
             .withColumns({**digits, "_given": F.get("_words", F.lit(0)), "_last": F.element_at("_words", -1),
                           "_later": F.when(F.size("_words") > 1, F.array_join(F.slice("_words", 2, F.size("_words")), " "))}))
    born_later = (F.col("_birth_date"), F.col("_later"))
    kinds = [(F.col("_cpf"), F.col("_birth_date")), *[(F.col("_cpf"), F.col("_last"), F.substring("_number", start, 4)) for start in (1, 5, 9)],
             (*born_later, F.substring("_given", 1, 2)), (*born_later, F.substring("_given", -2, 2))]
    keys = [F.when(reduce(and_, [v.isNotNull() for v in values]), F.xxhash64(F.lit(i), *values)) for i, values in enumerate(kinds)]
    return parts.withColumn("keys", F.array_compact(F.array(*keys))).select(*people.columns, "keys")


def _agreement(field: str) -> Column:
    """2 if equal, 1 if one or two characters differ, 0 otherwise or if a value is missing."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = F.levenshtein(a, b, 2) >= 0
    return F.when(a == b, 2).when(near, 1).otherwise(0).alias(field)


def learn_agreement(compared: np.ndarray, strangers: np.ndarray, n_people: int) -> np.ndarray:
    """For every outcome, the probability that the pair is one person.

    The first two arguments count pairs by outcome (name, birth date, tax number; three levels
    each).  Pairs that share no key count as strangers, so the share of true pairs is that among
    all pairs of ``n_people``: the more people, the more agreement it takes.
    """
    def shares(counts: np.ndarray) -> list[np.ndarray]:
        sums = [counts.sum(axis=tuple({0, 1, 2} - {f})) for f in range(3)]
        return [(s + 0.5) / (s.sum() + 1.5) for s in sums]

    def likelihood(p: list[np.ndarray]) -> np.ndarray:
        return np.einsum("i,j,k->ijk", *p)

    other, same, prior = likelihood(shares(strangers)), [np.array([0.05, 0.25, 0.7])] * 3, 1 / max(2, n_people)
    every = max(1, n_people * (n_people - 1) / 2)
    for _ in range(ROUNDS):
        one = prior * likelihood(same)
        probability = one / (one + (1 - prior) * other)
        same, prior = shares(compared * probability), (0.5 + (compared * probability).sum()) / (1 + every)
    return probability


def likely_same_people(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of registrations that are one person with a probability of ``least`` or more.

    Returns person_a < person_b and p_same.  Only name, birth_date and cpf decide; values
    that are missing agree with nothing.
    """
    written = F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in FIELDS])
    rows = (_with_keys(people.select("person_id", *FIELDS))
            .select("person_id", written.alias("written"), *[F.lower(F.trim(c)).alias(c) for c in FIELDS], "keys").checkpoint())
    record = F.struct("person_id", "written", *FIELDS)
    keyed = rows.select(F.explode("keys").alias("key"), record.alias("r"))
    pairs = (keyed.withColumnRenamed("r", "a").join(keyed.withColumnRenamed("r", "b"), "key")
             .where("a.person_id < b.person_id"))
    # Strangers: neighbours in an order that has nothing to do with who they are.
    shuffled = Window.partitionBy(F.pmod(F.xxhash64("person_id"), F.lit(1024))).orderBy(F.xxhash64("person_id", F.lit(1)), "person_id")
    strangers = rows.select(record.alias("a"), F.lead(record).over(shuffled).alias("b")).where("b is not null")

    def outcomes(df: DataFrame) -> np.ndarray:
        counts = np.zeros((3, 3, 3))
        for *levels, n in df.groupBy(*FIELDS).count().collect():
            counts[tuple(levels)] = n
        return counts

    # Pairs that share several keys count once; only numbers are kept of each.
    sides = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("person_id", "written") for side in "ab"]
    compared = (pairs.select(*sides, *map(_agreement, FIELDS)).distinct()
                .select(F.col("person_id_a").alias("person_a"), F.col("person_id_b").alias("person_b"), *FIELDS).checkpoint())
    probability = learn_agreement(outcomes(compared), outcomes(strangers.select(*map(_agreement, FIELDS))), rows.count())
    table = F.array(*[F.lit(float(p)) for p in probability.ravel()])
    return (compared.withColumn("p_same", F.get(table, 9 * F.col("name") + 3 * F.col("birth_date") + F.col("cpf")))
            .where(F.col("p_same") >= least).select("person_a", "person_b", "p_same"))
