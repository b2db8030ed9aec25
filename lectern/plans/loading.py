"""Validated loading of school tables: every declared rule, checked as a distributed job.

``validate`` tags each distinct row of a raw batch with the first rule it
breaks, or null when it is accepted:

1. row rules, in one projection: required values, text lengths, form dates and
   small-integer types, the grade range, enumerated labels;
2. foreign keys, as joins against the parents' accepted key sets;
3. primary and unique keys in arrival order (``operators.firstwins``), against
   stored rows too when appending: a stored row always came first.

Whole rows are not shuffled.  The second step first lists the references that no parent
has.  Then the batch is written once, with a number for each row.  The third step reads
only keys from that copy and lists the rows that repeat one; copies are told apart and
arrival is compared only among rows whose key occurs more than once.
Accepted rows go to the stored table; refused rows go to a quarantine table with
the rule each broke.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import grouping_keys, iso_date, label_of, text_length, utc_timestamp
from lectern.operators.firstwins import mark_sole_earliest
from lectern.session import new_workspace
from lectern.sources import LOAD_ORDER, SPECS, TableSpec, read_raw, read_stored, table_path
from lectern.sources.schema import LOAD_TIME, ForeignKey

RULE = "rule"
ROW = "_row"
QUARANTINE = "_quarantine"

#: Marks a row that equals another one; such rows are neither accepted nor refused.
COPY = "copy"

#: Lists of up to so many rows are sent to every task, where each takes some 50 bytes.
SHORT_LIST = 4_000_000

# Which tables a table's foreign keys point at, for loading parents first.
PARENTS = {name: tuple(dict.fromkeys(fk.parent for fk in spec.foreign_keys)) for name, spec in SPECS.items()}


def _first_rule(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails (``cond`` true means broken), else null."""
    exprs = [F.when(cond, F.lit(name)) for name, cond in checks]
    return F.coalesce(*exprs) if exprs else F.lit(None).cast("string")


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """The rules a single row can break on its own, in the order they are reported."""
    checks: list[tuple[str, Column]] = []
    for c in spec.required:
        checks.append((f"required:{c}", F.col(c).isNull()))
    for c, n in spec.max_chars.items():
        checks.append((f"max_length:{c}", text_length(c) > n))
    for c in spec.text_dates:
        checks.append((f"type:{c}", F.col(c).isNotNull() & iso_date(c).isNull()))
    for c, (lo, hi) in spec.int_ranges.items():
        checks.append((f"type:{c}", (F.col(c) < lo) | (F.col(c) > hi)))
    for c, (lo, hi) in spec.value_ranges.items():
        checks.append((f"range:{c}", (F.col(c) < lo) | (F.col(c) > hi)))
    for c, labels in spec.enums.items():
        checks.append((f"enum:{c}", F.col(c).isNotNull() & label_of(c, labels).isNull()))
    return checks


def row_rules_broken(spec: TableSpec) -> Column:
    """The first rule that a row breaks on its own, or null."""
    return _first_rule(row_rules(spec))


def apply_defaults(batch: DataFrame, spec: TableSpec, load_time=None) -> DataFrame:
    """Fill the columns a batch omits with their declared defaults (never replaces a null).

    ``load_time`` (a UTC timestamp text or datetime) stamps an omitted
    ``created_at``; by default the current time.
    """
    present = set(batch.columns)
    fills = {}
    for c, dtype in spec.columns:
        if c in present:
            continue
        default = spec.defaults.get(c)
        if default == LOAD_TIME:
            value = utc_timestamp(load_time) if load_time is not None else F.current_timestamp()
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        fills[c] = value.cast(spec.raw_schema[c].dataType)
    return batch.withColumns(fills).select(*spec.column_names) if fills else batch.select(*spec.column_names)


def _all_present(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _unique_key_exprs(key, collated: dict[str, Column]) -> dict[str, Column]:
    return {f"_k{i}": (collated[c] if c in key.collated else F.col(c)) for i, c in enumerate(key.columns)}


def _listed(written: DataFrame, length: int | None = None) -> DataFrame:
    """A written list, sent to every task unless it is long or the session joins without broadcasts.

    The rows that are joined with a short list then stay where they are.
    """
    allowed = int(written.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").rstrip("bB")) >= 0
    return F.broadcast(written) if allowed and (written.count() if length is None else length) <= SHORT_LIST else written


def _unknown_references(rows: DataFrame, fk: ForeignKey, parent: DataFrame, names: list[str]) -> DataFrame:
    """The values of a foreign key, in columns ``names``, that no row of ``parent`` has; only keys are shuffled."""
    spark = rows.sparkSession
    refs, ids = (df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)], F.lit(src).alias("_src")).where(_all_present(names))
                 for df, columns, src in ((rows, fk.columns, 1), (parent, fk.parent_columns, 0)))
    path = new_workspace(spark, "unknown-references")
    refs.unionByName(ids).groupBy(*names).agg(F.min("_src").alias("_src")).where("_src = 1").select(*names).write.parquet(path)
    return spark.read.parquet(path).withColumn("_unknown", F.lit(True))


def check_rows(batch: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each batch row, numbered, with the first rule it breaks by itself or against its parents.

    Copies of a row are still there; ``repeated_keys`` lists them.
    """
    rows = apply_defaults(batch, spec)
    tagged = rows.withColumn(RULE, row_rules_broken(spec))
    for fk in spec.foreign_keys:
        if (parents or {}).get(fk.parent) is None:
            continue
        names = [f"_ref{i}" for i in range(len(fk.columns))]
        unknown = _listed(_unknown_references(rows, fk, parents[fk.parent], names))
        # A row without a reference gets a number of its own, or all such rows could go to one task.
        refs = {n: F.coalesce(c, F.xxhash64(*spec.column_names)) for n, c in zip(names, fk.columns)}
        broken = F.col("_unknown").isNotNull() | ~_all_present(fk.columns)
        tagged = (tagged.withColumns(refs).join(unknown, names, "left")
                  .withColumn(RULE, F.coalesce(F.col(RULE), F.when(broken, F.lit(f"foreign_key:{fk.parent}"))))
                  .drop("_unknown", *names))
    return tagged.select(*spec.column_names, RULE, F.monotonically_increasing_id().alias(ROW))


def repeated_keys(checked: DataFrame, spec: TableSpec, stored: DataFrame | None = None) -> DataFrame:
    """(row number, rule) of the valid rows in ``checked`` that repeat a primary or unique key, or another row.

    Each key's values are counted first.  Whole rows and their arrival are compared only where a
    value occurs twice or more; what is found is written out, so that Spark knows how little it is.
    """
    spark = checked.sparkSession
    needed = list(dict.fromkeys([c for key in spec.unique_keys for c in key.columns] + list(spec.arrival or [])))
    valid = checked.where(F.col(RULE).isNull())
    pool = valid.select(ROW, *needed, F.lit(1).alias("_src"))
    if stored is not None:
        earlier = stored.select(F.lit(None).cast("bigint").alias(ROW), *[
            F.col(c).cast(spec.raw_schema[c].dataType) if c not in spec.text_dates
            else F.date_format(c, "yyyy-MM-dd").alias(c) for c in needed], F.lit(0).alias("_src"))
        pool = earlier.unionByName(pool)
    order = None if spec.arrival is None else [F.col("_src")] + [F.col(c) for c in spec.arrival]
    if stored is not None and order is None:
        # Without an arrival order inside the batch, stored rows still come first.
        order = [F.col("_src")]
    collated = grouping_keys(pool, [c for key in spec.unique_keys for c in key.collated])
    path = new_workspace(spark, f"repeated-{spec.name}")
    copies = None
    refused = [spark.range(0).select(F.col("id").alias(ROW), F.lit(0).alias("_key"))]
    # Each key's winners come from the same pool, independently of the other keys.
    for i, key in enumerate(spec.unique_keys):
        exprs = _unique_key_exprs(key, collated)
        (pool.select("_src", *[e.alias(k) for k, e in exprs.items()]).where(_all_present(exprs))
         .groupBy(*exprs).agg(F.count(F.lit(1)).alias("_n"), F.max("_src").alias("_src"))
         .where("_n > 1 and _src = 1").select(*exprs).write.parquet(f"{path}/{i}"))
        repeated = spark.read.parquet(f"{path}/{i}")
        if (length := repeated.count()) == 0:
            continue
        repeated = _listed(repeated, length)
        if i == 0:
            # The first key is required, so copies of a valid row are among the rows that repeat it.
            rows = valid.withColumns(exprs).join(repeated, list(exprs), "left_semi").select(ROW, *spec.column_names)
            rows.write.parquet(f"{path}/rows")
            rows = spark.read.parquet(f"{path}/rows")
            first = rows.groupBy(*spec.column_names).agg(F.min(ROW).alias(ROW))
            rows.select(ROW).join(first.select(ROW), ROW, "left_anti").write.parquet(f"{path}/copies")
            copies = spark.read.parquet(f"{path}/copies")
            refused.append(copies.select(ROW, F.lit(-1).alias("_key")))
            copies = _listed(copies)
        rivals = pool.withColumns(exprs).join(repeated, list(exprs), "left_semi")
        if copies is not None:
            rivals = rivals.join(copies, ROW, "left_anti")
        rivals.select(ROW, "_src", *exprs, *[c for c in spec.arrival or []]).write.parquet(f"{path}/rivals-{i}")
        rivals = spark.read.parquet(f"{path}/rivals-{i}")
        refused.append(mark_sole_earliest(rivals.where("_src = 1"), {k: F.col(k) for k in exprs}, order, "_ok", pool=rivals)
                       .where(~F.col("_ok")).select(ROW, F.lit(i).alias("_key")))
    rules = F.array(*[F.lit(f"duplicate:{key.name}") for key in spec.unique_keys])
    return (reduce(DataFrame.unionByName, refused).groupBy(ROW).agg(F.min("_key").alias("_key"))
            .select(ROW, F.when(F.col("_key") < 0, F.lit(COPY)).otherwise(F.get(rules, F.col("_key"))).alias("_repeats")))


@dataclass
class StagedTable:
    """A validated table: its rows as checked and written once, and the few that repeat a key or another row."""

    spec: TableSpec
    path: str
    spark: SparkSession

    @property
    def name(self) -> str:
        return self.spec.name

    @cached_property
    def _repeats(self) -> DataFrame:
        return _listed(self.spark.read.parquet(f"{self.path}/repeats"))

    def _judged(self) -> DataFrame:
        """Every row with its rule; copies of a valid row are left out, those of a refused one are not."""
        return (self.spark.read.parquet(f"{self.path}/checked").join(self._repeats, ROW, "left").where(~F.col("_repeats").eqNullSafe(COPY))
                .select(*self.spec.column_names, F.coalesce(RULE, "_repeats").alias(RULE)))

    def accepted(self) -> DataFrame:
        return accepted_rows(self._judged(), self.spec)

    def rejected(self) -> DataFrame:
        return rejected_rows(self._judged()).distinct()

    def tagged(self) -> DataFrame:
        return self._judged().where(F.col(RULE).isNull()).unionByName(self.rejected())


def stage(spark: SparkSession, name: str, batch: DataFrame, parents: dict[str, DataFrame] | None, workspace: str,
          stored: DataFrame | None = None) -> StagedTable:
    """Validate a batch and write its rows once under ``workspace``."""
    staged = StagedTable(SPECS[name], f"{workspace}/{name}", spark)
    check_rows(batch, staged.spec, parents).write.parquet(f"{staged.path}/checked")
    repeated_keys(spark.read.parquet(f"{staged.path}/checked"), staged.spec, stored).write.parquet(f"{staged.path}/repeats")
    return staged


def validate(batch: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
             stored: DataFrame | None = None) -> DataFrame:
    """Each distinct batch row with column ``rule``: the first rule it breaks, null if accepted.

    ``parents`` maps a parent table name to its accepted rows.  ``stored``
    holds the rows already in the table; they count as arriving before the
    batch, so a batch row repeating a stored key is refused.
    """
    spark = batch.sparkSession
    return stage(spark, spec.name, batch, parents, new_workspace(spark, "checked"), stored).tagged()


def accepted_rows(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows in the stored form: declared types, dates parsed, enum values as labels."""
    cols = []
    for c, dtype in spec.columns:
        if c in spec.text_dates:
            cols.append(iso_date(c).alias(c))
        elif c in spec.enums:
            cols.append(label_of(c, spec.enums[c]).alias(c))
        else:
            cols.append(F.col(c).cast(dtype).alias(c))
    return tagged.where(F.col(RULE).isNull()).select(*cols)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Refused rows as they arrived, with the rule each broke."""
    return tagged.where(F.col(RULE).isNotNull())


def publish(staged: StagedTable, store_root: str, mode: str = "overwrite") -> None:
    """Write a staged table's accepted rows to the store and its refused rows to the quarantine."""
    staged.accepted().write.mode(mode).parquet(table_path(store_root, staged.name))
    staged.rejected().write.mode(mode).parquet(table_path(f"{store_root}/{QUARANTINE}", staged.name))


def _ancestors(name: str) -> list[str]:
    """The table and every table it depends on, parents first."""
    need = set()

    def visit(t):
        if t not in need:
            need.add(t)
            for p in PARENTS[t]:
                visit(p)

    visit(name)
    return [t for t in LOAD_ORDER if t in need]


def dependency_levels(names: list[str]) -> list[list[str]]:
    """Tables grouped by depth in the foreign-key graph: each group needs only earlier groups."""
    depth: dict[str, int] = {}
    for t in LOAD_ORDER:
        depth[t] = 1 + max((depth[p] for p in PARENTS[t]), default=-1)
    groups: dict[int, list[str]] = {}
    for t in LOAD_ORDER:
        if t in names:
            groups.setdefault(depth[t], []).append(t)
    return [groups[d] for d in sorted(groups)]


def _raw(spark: SparkSession, source: str | dict[str, DataFrame], name: str) -> DataFrame:
    return read_raw(spark, source, name) if isinstance(source, str) else source[name]


def stage_tables(spark: SparkSession, source: str | dict[str, DataFrame], names: list[str], workspace: str) -> dict[str, StagedTable]:
    """Validate raw tables parents first, each child against its parents' accepted rows.

    ``source`` is the folder of the raw tables, or the tables themselves by name.

    Tables of the same depth do not depend on each other, so their validations
    are submitted together as concurrent Spark jobs; the next depth starts when
    they are all written.
    """
    staged: dict[str, StagedTable] = {}

    def run(t: str) -> StagedTable:
        parents = {p: staged[p].accepted() for p in PARENTS[t]}
        return stage(spark, t, _raw(spark, source, t), parents, workspace)

    for group in dependency_levels(names):
        if len(group) == 1:
            staged[group[0]] = run(group[0])
            continue
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            for t, result in zip(group, pool.map(run, group)):
                staged[t] = result
    return staged


def load_table(spark: SparkSession, raw_root: str, name: str, store_root: str | None = None) -> DataFrame:
    """Validate ``name`` against its parents' accepted rows and store its accepted rows.

    Returns the stored table as written.  ``store_root`` defaults to a fresh
    folder under the session's shared checkpoint root.
    """
    workspace = new_workspace(spark, f"load-{name}")
    store_root = store_root or f"{workspace}/store"
    # Parents are validated (their accepted rows are needed) but only ``name`` is stored.
    staged = stage_tables(spark, raw_root, _ancestors(name), workspace)
    publish(staged[name], store_root)
    return read_stored(spark, store_root, name)


def rebuild_school_dataset(spark: SparkSession, source: str | dict[str, DataFrame], store_root: str | None = None) -> DataFrame:
    """Validate all eleven tables, then replace the stored dataset, parents first.

    ``source`` is the folder of the raw tables, or the tables themselves by name.

    Nothing in the store is overwritten until every table has been validated.
    Returns one row per table: rows read (repeats included), accepted and
    rejected (distinct rows read minus accepted).
    """
    workspace = new_workspace(spark, "rebuild")
    store_root = store_root or f"{workspace}/store"
    staged = stage_tables(spark, source, list(LOAD_ORDER), workspace)
    for group in dependency_levels(list(LOAD_ORDER)):
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            list(pool.map(lambda t: publish(staged[t], store_root), group))

    def count_as(df: DataFrame, t: str, measure: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(t).alias("table_name"), F.lit(measure).alias("measure"), "n")

    counts = reduce(DataFrame.unionByName, [
        frame for t in LOAD_ORDER for frame in (
            count_as(_raw(spark, source, t), t, "read"),
            count_as(spark.read.schema(SPECS[t].raw_schema).parquet(table_path(f"{store_root}/{QUARANTINE}", t)), t, "rejected"),
            count_as(read_stored(spark, store_root, t), t, "accepted"))])
    per_table = counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in ("read", "rejected", "accepted")])
    return per_table.select("table_name", F.col("read").alias("rows_read"),
                            F.col("accepted").alias("rows_accepted"),
                            F.col("rejected").alias("rows_rejected"))


def _load_job(name):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return load_table(spark, root, name)
    job.__name__ = f"load_{name}_job"
    job.__doc__ = f"Validate and load the {name} table from the raw tables under ``root``."
    return job


load_people_job = _load_job("people")
load_courses_job = _load_job("courses")
load_subjects_job = _load_job("subjects")
load_students_job = _load_job("students")
load_teachers_job = _load_job("teachers")
load_enrollments_job = _load_job("enrollments")
load_grades_job = _load_job("grades")
load_assignments_job = _load_job("assignments")
load_contracts_job = _load_job("contracts")
load_installments_job = _load_job("installments")
load_payments_job = _load_job("payments")


def rebuild_school_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_school_dataset(spark, root)
