"""Append a raw batch to any stored table, with every declared check and both admission rules.

The batch is validated against the stored rows of the same table (which always
arrived first) and the stored parent tables; new contracts then pass the
one-open-contract rule and new enrollments the overdue-tuition rule.  In
atomic mode (the default) one refused row refuses the whole batch and nothing
is written; in quarantine mode accepted rows are appended and refused rows go
to the quarantine with the rule each broke.

A batch may leave out the table's id.  Accepted rows then get ids that continue
from the largest stored one without gaps, in arrival order; refused rows use none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.dense_ids import assign_dense_ids
from lectern.plans.admission import OPEN_CONTRACT_MESSAGE, OVERDUE_MESSAGE, ADMITTED, admit_contracts, admit_enrollments
from lectern.plans.loading import PARENTS, QUARANTINE, RULE, accepted_rows, rejected_rows, validate
from lectern.session import new_workspace
from lectern.sources import SPECS, path_exists, read_stored, table_path

#: Tables whose first column is an id of their own.
NUMBERED = ("people", "courses", "subjects", "students", "teachers", "grades", "contracts", "installments", "payments")

OPEN_CONTRACT_RULE = "admission:open_contract"
OVERDUE_RULE = "admission:overdue_tuition"
RULE_MESSAGES = {OPEN_CONTRACT_RULE: OPEN_CONTRACT_MESSAGE, OVERDUE_RULE: OVERDUE_MESSAGE}


def _stored(spark: SparkSession, store_root: str, name: str) -> DataFrame | None:
    path = table_path(store_root, name)
    return read_stored(spark, store_root, name) if path_exists(spark, path) else None


def check_batch(spark: SparkSession, store_root: str, table: str, batch: DataFrame) -> DataFrame:
    """The distinct batch rows tagged with the first rule each breaks (``rule`` null when accepted)."""
    spec = SPECS[table]
    stored = _stored(spark, store_root, table)
    # A parent table that isn't stored has no rows, so nothing can refer to it.
    parents = {p: df if (df := _stored(spark, store_root, p)) is not None else spark.createDataFrame([], SPECS[p].schema)
               for p in PARENTS[table]}
    tagged = validate(batch, spec, parents, stored)
    cols = spec.column_names
    if table == "contracts":
        valid = tagged.where(F.col(RULE).isNull()).drop(RULE)
        empty = spark.createDataFrame([], spec.schema)
        admitted = admit_contracts(valid, stored if stored is not None else empty)
        tagged = (admitted.withColumn(RULE, F.when(~F.col(ADMITTED), F.lit(OPEN_CONTRACT_RULE)))
                  .select(*cols, RULE).unionByName(tagged.where(F.col(RULE).isNotNull())))
    elif table == "enrollments":
        contracts = _stored(spark, store_root, "contracts")
        installments = _stored(spark, store_root, "installments")
        if contracts is not None and installments is not None:
            valid = tagged.where(F.col(RULE).isNull()).drop(RULE)
            admitted = admit_enrollments(valid, contracts, installments)
            tagged = (admitted.withColumn(RULE, F.when(~F.col(ADMITTED), F.lit(OVERDUE_RULE)))
                      .select(*cols, RULE).unionByName(tagged.where(F.col(RULE).isNotNull())))
    return tagged


def append_batch(spark: SparkSession, store_root: str, table: str, batch: DataFrame,
                 atomic: bool = True) -> DataFrame:
    """Check a raw batch against the store and append it; returns the tagged batch rows.

    The tagged rows are written once under a fresh workspace, and the write
    (or the refusal) is decided from that copy.
    """
    spec = SPECS[table]
    workspace = new_workspace(spark, f"append-{table}")
    id_column = spec.column_names[0] if table in NUMBERED else None
    unnumbered = id_column is not None and id_column not in batch.columns
    if unnumbered:
        # Stand-in ids keep rows apart that look alike; they are below all stored ones.
        batch = batch.withColumn(id_column, F.monotonically_increasing_id() - F.lit(1 << 62)).checkpoint()
    check_batch(spark, store_root, table, batch).write.parquet(f"{workspace}/tagged")
    tagged = spark.read.parquet(f"{workspace}/tagged")
    n_refused = tagged.where(F.col(RULE).isNotNull()).limit(1).count()
    if atomic and n_refused:
        return tagged
    accepted = accepted_rows(tagged, spec)
    if unnumbered:
        stored = _stored(spark, store_root, table)
        largest = (stored.agg(F.max(id_column)).first()[0] if stored is not None else None) or 0
        others = [c for c in spec.column_names if c not in (id_column, "created_at")]
        order = [c for c in ("created_at",) if c in spec.column_names] + others
        accepted = (assign_dense_ids(accepted.drop(id_column), [F.col(c).asc_nulls_first() for c in order], largest + 1, id_column)
                    .select(*spec.column_names))
    accepted.write.mode("append").parquet(table_path(store_root, table))
    if n_refused:
        rejected_rows(tagged).write.mode("append").parquet(table_path(f"{store_root}/{QUARANTINE}", table))
    return tagged
