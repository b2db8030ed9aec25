"""Operators against brute-force versions: overlaps, components, dense ids, heavy hitters, sketches."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.functions import label_of
from lectern.operators.components import connected_components
from lectern.operators.dense_ids import assign_dense_ids
from lectern.operators.overlaps import overlapping_pairs
from lectern.plans import identity, keys, sketches
from tests.load_model import fold

D0 = dt.date(2024, 1, 1)


def _brute_overlaps(rows):
    out = set()
    for g, i, s, e in rows:
        for g2, j, s2, e2 in rows:
            if g == g2 and i < j:
                end_a = e or dt.date.max
                end_b = e2 or dt.date.max
                if s <= end_b and s2 <= end_a:
                    out.add((g, i, j))
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 700), st.one_of(st.none(), st.integers(0, 400))),
                min_size=1, max_size=12))
def test_overlaps_match_all_pairs_check(spark, spec):
    rows = [(g, i, D0 + dt.timedelta(days=s), None if n is None else D0 + dt.timedelta(days=s + n))
            for i, (g, s, n) in enumerate(spec)]
    df = spark.createDataFrame(rows, "g bigint, i bigint, s date, e date")
    got = {tuple(r) for r in overlapping_pairs(df, "g", "i", "s", "e").collect()}
    assert got == _brute_overlaps(rows)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, edges):
    nodes = sorted({n for e in edges for n in e} | {41, 42})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges or [(41, 41)], "src bigint, dst bigint"))
    want = _union_find(nodes, edges)
    assert {r["node"]: r["component"] for r in got.collect()} == {n: min(
        m for m in nodes if want[m] == want[n]) for n in nodes}


def test_long_chain_is_one_component(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(n + 1)], "node bigint")
    got = connected_components(nodes, edges)
    assert got.select("component").distinct().collect()[0][0] == 0
    assert got.count() == n + 1


def test_identity_clusters_match_union_find(spark, odd_root):
    rows = pq.read_table(f"{odd_root}/people.parquet").to_pylist()
    ids = {r["person_id"] for r in rows if r["person_id"] is not None}
    edges = []
    by = {}
    for r in rows:
        if r["person_id"] is None:
            continue
        digits = "".join(ch for ch in (r["cpf"] or "") if ch.isdigit())
        if digits:
            by.setdefault(("cpf", digits), []).append(r["person_id"])
        if r["email"] is not None:
            by.setdefault(("email", fold(r["email"])), []).append(r["person_id"])
    for members in by.values():
        edges += [(members[0], m) for m in members[1:]]
    comp = _union_find(ids, edges)
    size = Counter(comp.values())
    got = identity.person_identity_clusters_job(spark, odd_root).collect()
    assert len(got) == len(ids)
    for r in got:
        assert r["cluster_id"] == min(m for m in ids if comp[m] == comp[r["person_id"]])
        assert r["cluster_size"] == size[comp[r["person_id"]]]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, odd_root, parts):
    payments = spark.read.parquet(f"{odd_root}/payments.parquet").repartition(parts)
    got = keys.number_payments(payments, start=1000)
    rows = got.orderBy("new_id").collect()
    distinct = payments.distinct().count()
    assert len(rows) == distinct
    assert [r["new_id"] for r in rows] == list(range(1000, 1000 + distinct))
    order = [tuple(r[c] for c in keys.PAYMENT_ARRIVAL) for r in rows]

    def k(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    assert order == sorted(order, key=k)


def test_dense_ids_on_many_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    got = assign_dense_ids(df, [F.col("v")], start=1).collect()
    assert sorted((r["new_id"], r["v"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_heavy_hitters_error_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    subj = [r["subject_id"] for r in pq.read_table(f"{root}/enrollments.parquet", columns=["subject_id"]).to_pylist()
            if r["subject_id"] is not None]
    n = len(subj)
    exact = Counter(subj)
    got = {r["subject_id"]: r["n_est"] for r in sketches.approx_top_subjects_job(spark, root).collect()}
    for s, f in exact.items():
        if f >= 0.01 * n:
            assert s in got
        if f < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.005 * n


def test_distinct_students_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    enr = spark.read.parquet(f"{root}/enrollments.parquet")
    exact = {r[0]: r[1] for r in enr.where("subject_id IS NOT NULL").groupBy("subject_id")
             .agg(F.count_distinct("student_id")).collect()}
    got = {r["subject_id"]: r["n_students_est"] for r in sketches.approx_distinct_students_per_subject_job(spark, root).collect()}
    assert set(got) == set(exact)
    for s, e in exact.items():
        assert abs(got[s] - e) <= 0.05 * e


def test_grade_quartiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    grades = pq.read_table(f"{root}/grades.parquet").to_pylist()
    course = {r["subject_id"]: r["course_id"] for r in pq.read_table(f"{root}/subjects.parquet").to_pylist()}
    seen = set()
    per_course: dict = {}
    for g in grades:
        t = tuple(g.values())
        if t in seen:
            continue
        seen.add(t)
        v = g["final_grade"]
        if v is None or not (0 <= v <= 10) or g["subject_id"] not in course:
            continue
        per_course.setdefault(course[g["subject_id"]], []).append(float(v))
    got = sketches.approx_grade_quantiles_by_course_job(spark, root).collect()
    assert {r["course_id"] for r in got} == set(per_course)
    for r in got:
        values = sorted(per_course[r["course_id"]])
        n = len(values)
        assert r["n_grades"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_defaults_fill_omitted_columns_only(spark):
    batch = spark.createDataFrame([(1, 2, None), (1, 2, None), (None, 3, dt.date(2025, 1, 1))],
                                  "student_id bigint, subject_id bigint, enrolled_on date")
    got = keys.fill_defaults(batch, "enrollments", "2026-01-05 00:00:00").collect()
    assert len(got) == 3
    assert {r["status"] for r in got} == {"ativa"}
    assert {r["created_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in got} == {dt.datetime(2026, 1, 5)}
    assert sum(r["student_id"] is None for r in got) == 1


def test_labels_ignore_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("PAGO",), ("Pago ",), ("cartão",), ("quitado",), (None,)], "v string")
    got = [r[0] for r in df.select(label_of("v", ("pago", "cartao"))).collect()]
    assert got == ["pago", "pago", "cartao", None, None]


def test_students_per_teacher_within_five_percent(spark, odd_root):
    a = spark.read.parquet(f"{odd_root}/assignments.parquet")
    e = spark.read.parquet(f"{odd_root}/enrollments.parquet")
    links = a.where("teacher_id IS NOT NULL AND subject_id IS NOT NULL").select("teacher_id", "subject_id").distinct()
    exact = {r[0]: (r[1], r[2]) for r in links.join(e.where("student_id IS NOT NULL").select("subject_id", "student_id"),
                                                    "subject_id", "left")
             .groupBy("teacher_id").agg(F.count_distinct("subject_id"), F.count_distinct("student_id")).collect()}
    got = sketches.approx_students_per_teacher(a, e).collect()
    assert {r["teacher_id"] for r in got} == set(exact)
    for r in got:
        n_subjects, n_students = exact[r["teacher_id"]]
        assert r["n_subjects"] == n_subjects
        assert abs(r["n_students_est"] - n_students) <= 0.05 * n_students


def test_plain_spellings_are_equal_exactly_where_values_are(spark):
    from lectern.functions import ci, grouping_keys, plain_spelling

    # Every printable ASCII character between two letters, and texts that differ in case, accents or spaces only.
    texts = [f"a{chr(n)}b" for n in range(32, 127)] + ["ab", "", " ", "Ana ", "ÁNA", " ana", "ana", "ação", "ACAO", "a\n", "a", "straße", "strasse", "\uff41", "Ünal", "unal"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", plain_spelling("s").alias("p"))
    pairs = rows.alias("x").crossJoin(rows.alias("y")).select((ci("x.s") == ci("y.s")).alias("same"), (F.col("x.p") == F.col("y.p")).alias("plain"))
    assert pairs.where("plain is not null and same != plain").count() == 0
    assert rows.where("p is null and s in ('ação', 'ÁNA', 'Ünal', 'a?b')").count() == 0

    def groups(d):
        return sorted(r["count"] for r in d.groupBy(grouping_keys(d, ["s"])["s"].alias("k")).count().collect())

    assert groups(df) == sorted(r["count"] for r in df.groupBy(ci("s").alias("k")).count().collect())
    known = df.where("s in ('Ana ', 'ÁNA', 'ana', 'ação', 'ACAO')")
    assert groups(known) == [2, 3]
    assert "SortAggregate" not in known.groupBy(grouping_keys(known, ["s"])["s"].alias("k")).count()._jdf.queryExecution().executedPlan().toString()
