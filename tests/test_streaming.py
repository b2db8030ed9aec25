"""Streams give the same result as one batch, however they are cut, replayed or restarted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from lectern.plans import admission, loading
from lectern.sources import SPECS, read_raw
from lectern.streaming import admissions, alerts, payments, totals


def _write_source(df, folder, chunks):
    """The table as ``chunks`` files in load-time order (equal load times share a file)."""
    micros = F.unix_micros("created_at")
    ranked = df.withColumn("_t", micros)
    bounds = sorted({r[0] for r in ranked.select("_t").distinct().collect()})
    cuts = [bounds[int(len(bounds) * i / chunks)] for i in range(1, chunks)]
    chunk = sum((F.when(F.col("_t") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    tagged = ranked.withColumn("_c", chunk).drop("_t")
    for i in range(chunks):
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table):
    return spark.readStream.schema(SPECS[table].raw_schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def contracts(spark, odd_root):
    return read_raw(spark, odd_root, "contracts")


@pytest.mark.parametrize("chunks", [1, 4])
def test_contract_stream_equals_one_batch(spark, contracts, tmp_path, chunks):
    _write_source(contracts, str(tmp_path / "src"), chunks)
    q = admissions.run_stream(_stream(spark, str(tmp_path / "src"), "contracts"),
                              admissions.contract_admission_sink(str(tmp_path / "store")), str(tmp_path / "ck"),
                              table="contracts")
    q.awaitTermination()
    got = admissions.read_admitted(spark, str(tmp_path / "store"), "contracts")
    empty = spark.createDataFrame([], SPECS["contracts"].schema)
    want = admission.admit_contracts(contracts, empty).where("admitted").select(*SPECS["contracts"].column_names)
    _same(got, want)


def test_replayed_micro_batch_adds_nothing(spark, contracts, tmp_path):
    sink = admissions.contract_admission_sink(str(tmp_path / "store"))
    first, second = contracts.randomSplit([0.5, 0.5], seed=7)
    sink(first, 0)
    sink(second, 1)
    before = admissions.read_admitted(spark, str(tmp_path / "store"), "contracts").collect()
    sink(second, 1)  # the same micro-batch delivered again after a restart
    after = admissions.read_admitted(spark, str(tmp_path / "store"), "contracts").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, contracts, tmp_path):
    src = str(tmp_path / "src")
    _write_source(contracts, src, 4)
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    source = spark.readStream.schema(SPECS["contracts"].raw_schema).option("maxFilesPerTrigger", 1).parquet(src)
    # First run: stop after two micro-batches.
    q = (source.dropDuplicates(SPECS["contracts"].column_names).writeStream
         .foreachBatch(admissions.contract_admission_sink(store))
         .option("checkpointLocation", ck).trigger(processingTime="0 seconds").start())
    while len(q.recentProgress) < 2:
        q.awaitTermination(0.5)
    q.stop()
    q = admissions.run_stream(_stream(spark, src, "contracts"), admissions.contract_admission_sink(store), ck,
                              table="contracts")
    q.awaitTermination()
    got = admissions.read_admitted(spark, store, "contracts")
    empty = spark.createDataFrame([], SPECS["contracts"].schema)
    _same(got, admission.admit_contracts(contracts, empty).where("admitted").select(*SPECS["contracts"].column_names))


def test_enrollment_stream_equals_one_batch(spark, odd_root, tmp_path):
    enr = read_raw(spark, odd_root, "enrollments")
    c, i = read_raw(spark, odd_root, "contracts"), read_raw(spark, odd_root, "installments")
    _write_source(enr, str(tmp_path / "src"), 3)
    q = admissions.run_stream(_stream(spark, str(tmp_path / "src"), "enrollments"),
                              admissions.enrollment_admission_sink(str(tmp_path / "store"), c, i), str(tmp_path / "ck"),
                              table="enrollments")
    q.awaitTermination()
    got = admissions.read_admitted(spark, str(tmp_path / "store"), "enrollments")
    want = admission.admit_enrollments(enr, c, i).where("admitted").select(*SPECS["enrollments"].column_names)
    _same(got, want)


def test_payment_stream_equals_the_payments_load(spark, odd_root, tmp_path):
    staged = loading.stage_tables(spark, odd_root, ["people", "students", "contracts", "installments"],
                                  str(tmp_path / "parents"))
    inst = staged["installments"].accepted()
    pay = read_raw(spark, odd_root, "payments")
    _write_source(pay, str(tmp_path / "src"), 4)
    inst.write.parquet(str(tmp_path / "installments"))
    stored = spark.readStream.schema(inst.schema).parquet(str(tmp_path / "installments"))
    payments.ingest_payments(_stream(spark, str(tmp_path / "src"), "payments"), stored, str(tmp_path / "store"),
                             str(tmp_path / "ck")).awaitTermination()
    got = admissions.read_admitted(spark, str(tmp_path / "store"), "payments")
    want = loading.accepted_rows(loading.validate(pay, SPECS["payments"], {"installments": inst}), SPECS["payments"])
    _same(got, want)


def test_daily_totals_equal_batch_totals(spark, odd_root, tmp_path):
    pay = read_raw(spark, odd_root, "payments")
    _write_source(pay, str(tmp_path / "src"), 4)
    q = totals.write_daily_totals(totals.daily_payment_totals(_stream(spark, str(tmp_path / "src"), "payments")),
                                  str(tmp_path / "totals"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = totals.read_daily_totals(spark, str(tmp_path / "totals"))
    want = (pay.distinct().where("paid_on IS NOT NULL").groupBy("paid_on")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(20,2)").alias("total_paid")))
    _same(got, want)


def test_a_payment_loaded_months_out_of_order_reaches_its_day(spark, tmp_path):
    # Payments made up for the test: the third file is older by load time than the first two.
    day = dt.date(2025, 3, 1)
    first, late = dt.datetime(2025, 9, 1), dt.datetime(2025, 3, 2)
    files = [[(1, 10, day, Decimal("5.00"), "pix", first)], [(2, 10, day, Decimal("7.00"), "pix", first)],
             [(3, 11, day, Decimal("9.00"), "pix", late), (1, 10, day, Decimal("5.00"), "pix", first)]]
    for rows in files:
        spark.createDataFrame(rows, SPECS["payments"].raw_schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    q = totals.write_daily_totals(totals.daily_payment_totals(_stream(spark, str(tmp_path / "src"), "payments")),
                                  str(tmp_path / "totals"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert [tuple(r) for r in totals.read_daily_totals(spark, str(tmp_path / "totals")).collect()] == [(day, 3, Decimal("21.00"))]


def test_payments_wait_for_nothing_but_their_installment(spark, tmp_path):
    # Rows made up for the test: an installment stored after the stream began, a payment id used
    # again, two payments with one id at the same time, and a stop between two runs.
    day, at = dt.date(2025, 3, 1), dt.datetime(2025, 3, 2, 1, 2, 3, 456789)
    later = at + dt.timedelta(days=1)

    def arrive(folder, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    def run():
        stored = spark.readStream.schema("installment_id long").parquet(str(tmp_path / "installments"))
        payments.ingest_payments(_stream(spark, str(tmp_path / "src"), "payments"), stored, str(tmp_path / "store"),
                                 str(tmp_path / "ck")).awaitTermination()

    raw = SPECS["payments"].raw_schema
    five = Decimal("5.10")
    arrive("installments", [(10,)], "installment_id long")
    arrive("src", [(1, 10, day, five, "PIX", at), (1, 10, day, five, "PIX", at), (2, 11, day, five, None, at),
                   (3, 10, day, five, "pix", at), (3, 10, day, five, "boleto", at), (4, None, day, five, "pix", at)], raw)
    run()
    arrive("installments", [(11,)], "installment_id long")
    arrive("src", [(1, 10, day, Decimal("7.00"), "pix", later), (5, 11, day, five, "cartão", later), (3, 10, day, five, "pix", later)], raw)
    run()
    got = {tuple(r) for r in admissions.read_admitted(spark, str(tmp_path / "store"), "payments")
           .withColumn("created_at", F.unix_micros("created_at")).collect()}
    micros = spark.createDataFrame([(at, later)], "a timestamp, b timestamp").select(F.unix_micros("a"), F.unix_micros("b")).first()
    assert got == {(1, 10, day, five, "pix", micros[0]), (5, 11, day, five, "cartao", micros[1])}
    refused = spark.read.parquet(str(tmp_path / "store" / "_quarantine" / "payments.parquet"))
    assert sorted((r["payment_id"], r["rule"]) for r in refused.collect()) == [
        (1, "duplicate:payment_id"), (2, "foreign_key:installments"), (3, "duplicate:payment_id"), (3, "duplicate:payment_id"),
        (3, "duplicate:payment_id"), (4, "required:installment_id")]


def test_students_barred_are_listed_once_for_many_micro_batches(spark, odd_root, tmp_path, monkeypatch):
    listed = []
    students_barred = admissions.students_barred
    monkeypatch.setattr(admissions, "students_barred", lambda *tables: listed.append(1) or students_barred(*tables))
    sink = admissions.enrollment_admission_sink(str(tmp_path), read_raw(spark, odd_root, "contracts"), read_raw(spark, odd_root, "installments"))
    for batch_id, batch in enumerate(read_raw(spark, odd_root, "enrollments").randomSplit([1.0] * 3, seed=3)):
        sink(batch, batch_id)
    assert len(listed) == 1


@pytest.mark.parametrize("chunks", [1, 4])
def test_alerts_do_not_depend_on_the_cut(spark, odd_root, tmp_path, chunks):
    pay, inst = read_raw(spark, odd_root, "payments"), read_raw(spark, odd_root, "installments")
    _write_source(pay, str(tmp_path / "src"), chunks)
    stream = alerts.overdue_alerts(_stream(spark, str(tmp_path / "src"), "payments"), inst)
    alerts.write_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "ck")).awaitTermination()
    got = alerts.read_alerts(spark, str(tmp_path / "alerts"))
    last = pay.agg(F.max("created_at")).first()[0]
    at = F.date_add("due_on", 3).cast("timestamp")
    bills = inst.distinct().where("amount is not null").withColumn("alert_at", at).where(F.col("alert_at") <= F.lit(last))
    paid = (pay.distinct().select("installment_id", "created_at", "amount_paid").join(bills.select("installment_id", "alert_at"), "installment_id")
            .where("created_at < alert_at").groupBy("installment_id").agg(F.sum("amount_paid").alias("paid")))
    want = (bills.join(paid, "installment_id", "left").withColumn("missing", (F.col("amount") - F.coalesce("paid", F.lit(0))).cast("decimal(21,2)"))
            .where("missing > 0").select("installment_id", "contract_id", "due_on", "alert_at", "missing"))
    assert want.count() > 0
    _same(got, want)


class _State:
    """Stands in for the state of one key and notes every call."""

    def __init__(self):
        self.calls, self.value = [], None

    def getValueState(self, name, schema):
        return self

    def registerTimer(self, at):
        self.calls.append(("timer", at))

    def exists(self):
        self.calls.append("exists")
        return self.value is not None

    def get(self):
        self.calls.append("get")
        return self.value

    def update(self, value):
        self.calls.append("update")
        self.value = value

    def clear(self):
        self.calls.append("clear")
        self.value = None


def test_alerts_keep_one_timer_for_all_days_of_a_block():
    state, waiting = _State(), alerts.WaitingInstallments()
    waiting.init(state)
    days = pd.DataFrame({"installment_id": range(40), "contract_id": 1, "due_day": range(40), "alert_at": [(d + 3) * 1000 for d in range(40)], "cents": 5})
    waiting.handleInitialState((0,), days, TimerValues(0, 0))
    assert state.calls == ["get", "update", ("timer", 3)]
    raised = pd.concat(waiting.handleExpiredTimer((0,), TimerValues(0, 32), ExpiredTimerInfo(3)))
    assert raised["installment_id"].tolist() == list(range(30))
    assert state.calls[3:] == ["get", "update", ("timer", 33)]


def test_payment_ids_of_a_block_are_read_and_written_once():
    state, ids = _State(), payments.FirstPayments()
    ids.init(state)

    def rules(*wanted):
        rows = pd.DataFrame({"row": "{}", "rule": None, "installment_id": 1, "payment_id": wanted, "arrived": range(len(wanted))})
        return pd.concat(ids.handleInputRows((0,), iter([rows]), TimerValues()))["rule"].notna().tolist()

    assert rules(1, 2, 2) == [False, False, True]
    assert rules(2, 3) == [True, False]
    assert state.calls == ["get", "update"] * 2
