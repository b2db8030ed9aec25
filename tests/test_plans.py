"""Plan shape: no job compares all pairs, runs row-at-a-time Python, or windows over a data key."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lectern.plans import academic, admission, billing, identity, quality, reports, risk, sketches
from lectern.sources import SPECS

MODULES = (reports, academic, billing, quality, admission, sketches)
JOBS = sorted((m.__name__.rsplit(".", 1)[1], n) for m in MODULES for n in dir(m) if n.endswith("_job")
              and n != "dedupe_payment_replays_job")

# Windows are allowed only over small, bounded inputs: the ten ranked subjects.
WINDOW_ALLOWED = {"top_subjects_by_enrollment_job"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_pairs_no_python_rows(spark, small_root, module, name):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    df = getattr(mod, name)(spark, small_root)
    df.count()
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in WINDOW_ALLOWED:
        assert "Window" not in plan, f"{name}: window"


def test_identity_and_risk_have_no_pairs(spark, small_root):
    for df in (identity.person_identity_clusters_job(spark, small_root),
               risk.predict_overdue_installments_job(spark, small_root)):
        df.count()
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_key_batch_is_validated_without_a_key_window(spark, tmp_path):
    """A batch where one e-mail is shared by a third of the rows (made-up rows for the test)."""
    from lectern.plans import loading

    rows = []
    for i in range(300):
        email = "shared@example.org" if i % 3 == 0 else f"p{i}@example.org"
        rows.append((i + 1, f"Pessoa {i}", "2000-01-01", f"{i:011d}", email, None, None,
                     dt.datetime(2024, 1, 1, 0, 0, i % 60, i)))
    batch = spark.createDataFrame(rows, SPECS["people"].raw_schema)
    tagged = loading.validate(batch, SPECS["people"])
    accepted = tagged.where("rule IS NULL").collect()
    # Of the 100 rows sharing the e-mail only the earliest survives; the other 200 are unique.
    assert len(accepted) == 201
    assert "Window" not in _plan(tagged)


def test_assignments_are_shuffled_without_sketches(spark):
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 10), (3, 12)], "teacher_id long, subject_id long")
    taken = spark.createDataFrame([(s, 10 + s % 2) for s in range(50)], "student_id long, subject_id long")
    found = sketches.approx_students_per_teacher(links, taken)
    assert "Exchange" not in _plan(found).split("Join")[0]
    assert {(t, n, round(e)) for t, n, e in found.collect()} == {(1, 2, 50), (2, 1, 25), (3, 1, 0)}


def test_key_conflicts_shuffle_no_wide_rows(spark):
    def table(name):
        rows = {"people": [(1, "Ana", None), (1, None, "Ana"), (2, "Rui", "x"), (2, "Rui", "x")]}.get(name, [])
        shown = [F.col(c) if name == "people" and c in ("person_id", "name", "email") else F.lit(None).cast(t).alias(c) for c, t in SPECS[name].columns]
        return spark.createDataFrame(rows, "person_id long, name string, email string").select(*shown)

    found = quality.primary_key_conflicts({t: table(t) for t in SPECS})
    grouped = [line for line in _plan(found).splitlines() if "HashAggregate" in line]
    assert grouped and not any("email" in line or " name#" in line for line in grouped)
    assert [tuple(r) for r in found.collect()] == [("people", "1", 2)]
