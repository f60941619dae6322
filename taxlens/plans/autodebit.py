"""Auto-debit ledger reports.

The ledger has one row per debit attempt; redelivered attempts repeat their
`sspd_id` with an identical row. Status 3 is a success, any other status a
failure (outcome 4). One outlet may hold a large share of all rows, so every
report aggregates with partial (map-side) aggregation before any shuffle and
never joins the raw ledger to anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxlens.functions.columns import audit_stamps, conform_types, tax_period, zero_fill
from taxlens.functions.periods import (
    DEFAULT_AS_OF,
    TaxMonth,
    month_range,
    month_start,
    next_month_start,
    period_index,
    period_of_index,
)
from taxlens.operators.aggregates import pivot_periods
from taxlens.operators.filters import all_nonzero, require_key
from taxlens.operators.sets import deal_by_key
from taxlens.schemas import AUTODEBIT, CLEAN_LEDGER, DEBIT_TOTALS, with_leading
from taxlens.session import scratch_dir
from taxlens.sinks.partitions import completed_keys, read_partitioned, read_runs, write_runs
from taxlens.sinks.snapshots import atomic_publish
from taxlens.sinks.snapshots import publish_report
from taxlens.sources.tables import read_table

# Raw ledger status of a successful debit, and the outcome code given to every other status.
SUCCESS = 3
FAILURE = 4
AMOUNT = "transactionamount"
MONEY = "decimal(28,2)"


def outcome_of(status: Column) -> Column:
    return F.when(status == SUCCESS, F.lit(SUCCESS)).when(status.isNotNull(), F.lit(FAILURE))


# ---------------------------------------------------------------- ingest


def ledger_rows(debits: DataFrame) -> DataFrame:
    """Raw rows with their tax period (yyyyMM, NULL when unreadable) and lateness."""
    period = tax_period(F.col("masapajak"), F.col("tahunpajak"))
    return debits.withColumn("period", period).withColumn(
        "is_late", F.coalesce(F.col("trx_time") >= next_month_start(F.col("period")), F.lit(False))
    )


def is_clean_ledger(debits: DataFrame) -> bool:
    """Whether `debits` is already the ingested ledger (one row per attempt, with its period)."""
    return set(CLEAN_LEDGER.fieldNames()) <= set(debits.columns) and "masapajak" not in debits.columns


def clean_ledger(debits: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per attempt (`sspd_id`) that has an outlet and a readable tax month.

    Repeated deliveries of an attempt are identical rows, so the distinct rows
    are exactly one per `sspd_id`. De-duplicating whole rows is a hash
    aggregate on the row (no sort). The rows are first dealt by `sspd_id`, evenly
    however skewed the outlets are, to a number of tasks that follows the size of
    the ledger: hashing them where they are read would fill a task's memory
    with ids that hardly ever repeat there. The
    ingested ledger (`ingest_debit_ledger`, stored by period) is passed through
    unchanged, so reports run from it skip this shuffle and prune to the
    periods they need.

    With `columns`, only those columns (plus `sspd_id`) are kept and
    de-duplicated: copies stay identical on any projection that keeps the id,
    and the shuffle carries only what the report reads.
    """
    wanted = list(CLEAN_LEDGER.fieldNames()) if columns is None else ["sspd_id", *[c for c in columns if c != "sspd_id"]]
    if is_clean_ledger(debits):
        return debits.select(*wanted)
    rows = ledger_rows(debits).where(F.col("nop").isNotNull() & F.col("period").isNotNull())
    return deal_by_key(conform_types(rows, CLEAN_LEDGER).select(*wanted), "sspd_id", debits.count()).distinct()


def ledger_quarantine(debits: DataFrame) -> DataFrame:
    """Every input row that cannot be placed, with the first reason that applies."""
    rows = ledger_rows(debits)
    reason = F.when(F.col("nop").isNull(), F.lit("nop_missing")).when(
        F.col("period").isNull(), F.lit("period_invalid")
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*debits.columns, "reason")


def ingest_debit_ledger(debits: DataFrame, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Store each attempt once, partitioned by tax period; set aside rows that cannot be placed.

    The rows join those stored before: a new version of the period-partitioned table holds the periods that this
    delivery touches, with their earlier attempts. So late rows add to a month, a rerun over the same input stores the same
    rows, and other periods are neither read nor written. Rejected rows are published to
    `quarantine` with their reason. Returns the clean ledger of this delivery.
    """
    clean = clean_ledger(debits)
    if target:
        stored = completed_keys(debits.sparkSession, target, "period")
        if stored:
            touched = [str(r.period) for r in clean.select("period").distinct().collect()]
            earlier = read_runs(debits.sparkSession, target, "period", [p for p in touched if p in stored], CLEAN_LEDGER)
            write_runs(clean.unionByName(earlier).distinct(), target, "period")
        else:
            write_runs(clean, target, "period")
    if quarantine:
        atomic_publish(ledger_quarantine(debits), quarantine)
    return clean


def read_ingested_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ingested ledger, over all deliveries."""
    return read_partitioned(spark, target, "period", CLEAN_LEDGER)


def ingest_debit_ledger_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the ledger under `target`/ledger and what cannot be placed under `target`/quarantine; return the stored ledger."""
    target = target or scratch_dir(spark, "debit-ledger")
    ingest_debit_ledger(read_table(spark, data_dir, "debits"), f"{target}/ledger", f"{target}/quarantine")
    return read_ingested_ledger(spark, f"{target}/ledger")


# ---------------------------------------------------------------- per-period totals


def debit_period_totals(debits: DataFrame) -> DataFrame:
    """Attempts, amount and late attempts per outlet, tax month and outcome, each attempt once."""
    clean = clean_ledger(debits, ["nop", "status", AMOUNT, "period", "is_late"]).where(F.col("status").isNotNull())
    out = clean.groupBy(F.col("nop").alias("nopd"), "period", outcome_of(F.col("status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(AMOUNT).alias("amount"),
        F.sum(F.col("is_late").cast("long")).alias("late_attempts"),
    )
    return conform_types(out, DEBIT_TOTALS)


def debit_period_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return debit_period_totals(read_table(spark, data_dir, "debits"))


def autodebit_success_rate(debits: DataFrame) -> DataFrame:
    """Monthly success rate over the whole ledger, with attempting and paying outlets.

    Attempts are first counted per (period, outlet), so the per-period rollup
    only sees one row per outlet and month.
    """
    clean = clean_ledger(debits, ["nop", "status", "period"]).where(F.col("status").isNotNull())
    per_outlet = clean.groupBy("period", "nop").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("status") == SUCCESS).cast("long")).alias("successes"),
    )
    out = per_outlet.groupBy("period").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
        F.count(F.lit(1)).alias("outlets"),
        F.count(F.when(F.col("successes") > 0, F.lit(1))).alias("paying_outlets"),
    )
    return out.select(
        F.col("period").cast("int"),
        F.col("attempts").cast("bigint"),
        F.col("successes").cast("bigint"),
        (F.col("successes") / F.col("attempts")).cast("double").alias("success_rate"),
        F.col("outlets").cast("bigint"),
        F.col("paying_outlets").cast("bigint"),
    )


def autodebit_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return autodebit_success_rate(read_table(spark, data_dir, "debits"))


def autodebit_failure_breakdown(debits: DataFrame) -> DataFrame:
    """Failed attempts and amounts per outlet, tax month and failure code, with their share.

    `share` divides by all attempts of the outlet and month with a known status;
    the window runs over the already aggregated rows (a handful per key).
    """
    clean = clean_ledger(debits, ["nop", "status", AMOUNT, "period"]).where(F.col("status").isNotNull())
    per_status = clean.groupBy("nop", "period", "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(AMOUNT).alias("amount")
    )
    total = F.sum("attempts").over(Window.partitionBy("nop", "period"))
    out = per_status.withColumn("share", F.col("attempts") / total).where(F.col("status") != SUCCESS)
    return out.select(
        F.col("nop").alias("nopd"),
        F.col("period").cast("int"),
        F.col("status").cast("int"),
        F.col("attempts").cast("bigint"),
        F.col("amount").cast(MONEY),
        F.col("share").cast("double"),
    )


def autodebit_failure_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return autodebit_failure_breakdown(read_table(spark, data_dir, "debits"))


def late_debit_postings(debits: DataFrame, grace_days: int = 0) -> DataFrame:
    """Attempts booked at or after the first instant of the month after their tax month (plus grace)."""
    clean = clean_ledger(debits, ["nop", "period", "trx_time"])
    closes = next_month_start(F.col("period"))
    late = clean.where(F.col("trx_time") >= closes + F.make_dt_interval(F.lit(grace_days)))
    return late.select(
        "sspd_id",
        F.col("nop").alias("nopd"),
        "period",
        "trx_time",
        F.timestamp_diff("DAY", closes, F.col("trx_time")).cast("int").alias("days_late"),
    )


def late_debit_postings_job(spark: SparkSession, data_dir: str, grace_days: int = 0) -> DataFrame:
    return late_debit_postings(read_table(spark, data_dir, "debits"), grace_days)


# ---------------------------------------------------------------- three-month streaks


def _slot_months(run: TaxMonth) -> list[TaxMonth]:
    return [run.shift(-3), run.shift(-2), run.shift(-1)]


def _streak_candidates(per_status: DataFrame, keys: Sequence[str], merge_failures: bool) -> DataFrame:
    """Turn per-(keys, nop, status) slot sums into streak candidates.

    One regroup per outlet and outcome: slots 2 and 3 are summed over every raw
    status of the outcome; slot 1 stays per raw status, one candidate per status
    present in the first month (that month is grouped by raw status),
    or one merged total with `merge_failures`. Candidates of one outlet and
    outcome differ only in slot 1, so de-duplicating that list collapses
    identical candidates without another exchange. Candidates need three
    non-zero sums.
    """
    keys = list(keys)
    a1, a2, a3 = (F.col(f"autodebet_{k}") for k in (1, 2, 3))
    outcome = F.when(F.col("status") == SUCCESS, F.lit(SUCCESS)).otherwise(F.lit(FAILURE))
    if merge_failures:
        first = F.sum(a1)
    else:
        first = F.array_distinct(F.collect_list(F.when(F.col("in_slot_1"), a1)))
    regrouped = per_status.groupBy(*keys, "nop", outcome.alias("status")).agg(
        first.alias("first"), F.sum(a2).alias("autodebet_2"), F.sum(a3).alias("autodebet_3")
    )
    if merge_failures:
        slot1 = F.col("first")
    else:
        slot1 = F.explode(F.when(F.size("first") > 0, F.col("first")).otherwise(F.array(F.lit(0).cast(MONEY))))
    out = regrouped.select(*keys, "nop", "status", slot1.alias("autodebet_1"), "autodebet_2", "autodebet_3")
    out = out.select(
        *keys, "nop", "status", *[zero_fill(F.col(f"autodebet_{k}"), MONEY).alias(f"autodebet_{k}") for k in (1, 2, 3)]
    )
    return all_nonzero(out, ["autodebet_1", "autodebet_2", "autodebet_3"])


def autodebit_streaks(debits: DataFrame, as_of=DEFAULT_AS_OF, merge_failures: bool = False) -> DataFrame:
    """Outlets whose debits succeeded, or failed, with non-zero totals in each of the three months before the run month.

    One scan: rows of the three months (exact two-digit month and four-digit
    year text) are summed per outlet and raw status into three slot columns in
    a single conditional aggregate, then regrouped per outcome.
    """
    run = TaxMonth.of(as_of)
    months = _slot_months(run)
    conds = {f"autodebet_{k}": (F.col("masapajak") == m.mm) & (F.col("tahunpajak") == m.yyyy) for k, m in enumerate(months, 1)}
    scoped = require_key(debits, "nop", "status")
    any_slot = conds["autodebet_1"] | conds["autodebet_2"] | conds["autodebet_3"]
    per_status = scoped.where(any_slot).groupBy("nop", "status").agg(
        *[zero_fill(F.sum(F.when(c, F.col(AMOUNT))), MONEY).alias(n) for n, c in conds.items()],
        F.max(conds["autodebet_1"]).alias("in_slot_1"),
    )
    out = _streak_candidates(per_status, [], merge_failures)
    label = run.shift(-1)
    out = out.select(F.col("nop").alias("nopd"), "status", "autodebet_1", "autodebet_2", "autodebet_3").withColumns(
        {"masapajak": F.lit(label.mm), "tahunpajak": F.lit(label.yyyy)}
    )
    return conform_types(audit_stamps(out, as_of), AUTODEBIT)


def streak_runs(debits: DataFrame, runs: Sequence[TaxMonth], merge_failures: bool = False) -> DataFrame:
    """Streak rows of several run months in one scan, keyed by `run_period`.

    A row of tax month p is slot 3 of run p+1, slot 2 of run p+2 and slot 1 of
    run p+3; it is routed to those runs (at most three copies) before the
    partial aggregation, so the ledger is read once for the whole range.
    Months must be written exactly as two-digit month and four-digit year text.
    """
    run_periods = [r.period for r in runs]
    exact = (
        F.col("masapajak").rlike(r"^(0[1-9]|1[0-2])\z") & F.col("tahunpajak").rlike(r"^[0-9]{4}\z")
    )
    period = F.when(exact, F.col("tahunpajak").cast("int") * 100 + F.col("masapajak").cast("int"))
    rows = require_key(debits, "nop", "status").withColumn("p", period).where(F.col("p").isNotNull())
    routes = F.array(
        *[
            F.struct(period_of_index(period_index(F.col("p")) + lag).alias("run_period"), F.lit(4 - lag).alias("slot"))
            for lag in (1, 2, 3)
        ]
    )
    routed = rows.select("nop", "status", AMOUNT, F.explode(routes).alias("r")).select(
        "nop", "status", AMOUNT, "r.run_period", "r.slot"
    ).where(F.col("run_period").isin(run_periods))
    conds = {f"autodebet_{k}": F.col("slot") == k for k in (1, 2, 3)}
    per_status = routed.groupBy("run_period", "nop", "status").agg(
        *[zero_fill(F.sum(F.when(c, F.col(AMOUNT))), MONEY).alias(n) for n, c in conds.items()],
        F.max(F.col("slot") == 1).alias("in_slot_1"),
    )
    out = _streak_candidates(per_status, ["run_period"], merge_failures)
    label = period_of_index(period_index(F.col("run_period")) - 1)
    stamp = month_start(F.col("run_period"))
    out = out.select(
        "run_period",
        F.col("nop").alias("nopd"),
        "status",
        "autodebet_1",
        "autodebet_2",
        "autodebet_3",
        F.lpad((label % 100).cast("string"), 2, "0").alias("masapajak"),
        F.floor(label / 100).cast("string").alias("tahunpajak"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    return conform_types(out, with_leading("run_period", "int", AUTODEBIT))


def autodebit_streak_history(debits: DataFrame, first: int, last: int, target: str) -> DataFrame:
    """Streaks of every run month from `first` to `last`, one partition per run month.

    Months already written are skipped; the pending ones are computed in one
    job and committed together, so a restart never loses or repeats a month.
    """
    spark = debits.sparkSession
    runs = month_range(first, last)
    done = completed_keys(spark, target, "run_period")
    pending = [r for r in runs if str(r.period) not in done]
    if pending:
        write_runs(streak_runs(debits, pending), target, "run_period")
    schema = with_leading("run_period", "int", AUTODEBIT)
    return read_runs(spark, target, "run_period", [str(r.period) for r in runs], schema)


def autodebit_streaks_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(autodebit_streaks(read_table(spark, data_dir, "debits"), as_of), target)


def autodebit_streaks_merged_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(autodebit_streaks(read_table(spark, data_dir, "debits"), as_of, merge_failures=True), target)


def autodebit_streak_history_job(
    spark: SparkSession, data_dir: str, first: int = 202304, last: int = 202407, target: str | None = None
) -> DataFrame:
    target = target or scratch_dir(spark, "autodebit_streak_history")
    return autodebit_streak_history(read_table(spark, data_dir, "debits"), first, last, target)


def debit_three_month_pivot(debits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Success and failure totals of the three months before the run month, side by side.

    Every non-NULL outlet of the whole ledger gets both rows. One conditional
    aggregate over the ledger builds the key list and all six sums at once.
    """
    run = TaxMonth.of(as_of)
    months = _slot_months(run)
    status = F.col("status")
    conds = {}
    for k, m in enumerate(months, 1):
        in_month = (F.col("masapajak") == m.mm) & (F.col("tahunpajak") == m.yyyy)
        conds[f"ok_{k}"] = in_month & (status == SUCCESS)
        conds[f"fail_{k}"] = in_month & status.isNotNull() & (status != SUCCESS)
    wide = pivot_periods(require_key(debits, "nop"), ["nop"], conds, AMOUNT, zero=True, dtype=MONEY)
    rows = F.array(
        F.struct(F.lit(SUCCESS).alias("status"), *[F.col(f"ok_{k}").alias(f"autodebet_{k}") for k in (1, 2, 3)]),
        F.struct(F.lit(FAILURE).alias("status"), *[F.col(f"fail_{k}").alias(f"autodebet_{k}") for k in (1, 2, 3)]),
    )
    out = wide.select(F.col("nop").alias("nopd"), F.explode(rows).alias("r")).select(
        "nopd", "r.status", "r.autodebet_1", "r.autodebet_2", "r.autodebet_3"
    )
    return out


def debit_three_month_pivot_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return debit_three_month_pivot(read_table(spark, data_dir, "debits"), as_of)


# ---------------------------------------------------------------- streak lengths


def success_streak_lengths(debits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current and longest run of consecutive months with a non-zero success total, per outlet.

    Months are numbered consecutively; within one outlet's counting months,
    month number minus row number is constant along a run (gaps and islands).
    The window holds one outlet's months, never its raw ledger rows.
    """
    run = TaxMonth.of(as_of)
    clean = clean_ledger(debits, ["nop", "status", AMOUNT, "period"]).where(
        (F.col("status") == SUCCESS) & (F.col("period") < run.period)
    )
    months = clean.groupBy("nop", "period").agg(F.sum(AMOUNT).alias("total")).where(
        F.col("total").isNotNull() & (F.col("total") != 0)
    )
    idx = period_index(F.col("period"))
    w = Window.partitionBy("nop").orderBy("period")
    islands = months.withColumn("island", idx - F.row_number().over(w))
    runs = islands.groupBy("nop", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("period").alias("last_period")
    )
    previous = run.shift(-1).period
    out = runs.groupBy("nop").agg(
        F.max(F.when(F.col("last_period") == previous, F.col("length"))).alias("current_streak"),
        F.max("length").alias("longest_streak"),
        F.max("last_period").alias("last_month"),
    )
    return out.select(
        F.col("nop").alias("nopd"),
        F.coalesce(F.col("current_streak"), F.lit(0)).cast("int").alias("current_streak"),
        F.col("longest_streak").cast("int"),
        F.col("last_month").cast("int"),
    )


def success_streak_lengths_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return success_streak_lengths(read_table(spark, data_dir, "debits"), as_of)


# ---------------------------------------------------------------- sketches


# Size of the HyperLogLog sketch (log2 of its buckets): relative standard error
# about 1.04 / sqrt(2 ** 14), under 1%.
HLL_LG_K = 14


def approx_active_outlets_per_month(debits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct paying outlets per tax month, from a HyperLogLog sketch per month.

    Each task keeps a fixed-size sketch per month and sketches merge exactly,
    so the estimate's error does not grow with the data; repeated rows do not
    change a distinct count, so the raw ledger needs no de-duplication.
    """
    rows = (clean_ledger(debits) if is_clean_ledger(debits) else ledger_rows(debits)).where(
        F.col("nop").isNotNull() & (F.col("status") == SUCCESS) & F.col("period").isNotNull()
    )
    out = rows.groupBy("period").agg(F.hll_sketch_estimate(F.hll_sketch_agg("nop", lg_k)).alias("paying_outlets"))
    return out.select(F.col("period").cast("int"), F.col("paying_outlets").cast("double"))


def approx_active_outlets_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_active_outlets_per_month(read_table(spark, data_dir, "debits"))


# Frequent-items sketch size: its count error is at most about 3.5 / size of the
# rows it summarises, which keeps estimates of outlets above 0.9% of the rows
# within 1% of their counts.
HEAVY_HITTER_SKETCH_SIZE = 65536
# Number of sketches built in parallel before the final merge.
HEAVY_HITTER_BUCKETS = 64


def debit_heavy_hitters(
    debits: DataFrame, min_share: float = 0.01, slack: float = 0.1, buckets: int = HEAVY_HITTER_BUCKETS
) -> DataFrame:
    """Outlets holding at least `min_share` of all ledger rows, from one bounded pass.

    Rows are split into `buckets` by a hash of the outlet id and each bucket
    keeps a mergeable frequent-items sketch of fixed size (`approx_top_k_accumulate`),
    built partially in every task. The bucket sketches are merged in parallel,
    and only `buckets` sketches meet in the final merge, so no single task
    receives one sketch per input task. An outlet's rows all fall in one
    bucket, so each estimate carries the error of its bucket alone. Outlets are
    reported when their estimate is at least `min_share * (1 - slack/2)` of the
    rows: every outlet at `min_share` is returned, none below `min_share * (1 - slack)`.
    """
    cutoff = min_share * (1 - slack / 2)
    max_items = int(1 / (min_share * (1 - slack))) + 1
    rows = debits.where(F.col("nop").isNotNull())
    per_bucket = rows.groupBy(F.pmod(F.xxhash64("nop"), F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(nop, {HEAVY_HITTER_SKETCH_SIZE})").alias("sketch"),
    )
    merged = per_bucket.agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_items * 2})").alias("top"),
    )
    items = merged.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("nopd"), F.col("t.count").cast("double").alias("est_rows"), "n"
    )
    return items.select("nopd", "est_rows", (F.col("est_rows") / F.col("n")).alias("share")).where(
        F.col("share") >= cutoff
    )


def debit_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return debit_heavy_hitters(read_table(spark, data_dir, "debits"))
