"""Data-quality checks on the VM table: repeated VM ids and rule checks
with a quarantine of the rows that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.labels import CORE_TOKENS, MEMORY_TOKENS
from tracelens.schemas import VMTABLE_COLUMNS
from tracelens.session import new_work_dir
from tracelens.tables import read_table

DOUBLE_COLUMNS = {"maxcpu", "avgcpu", "p95maxcpu"}


def _key(c: str) -> Column:
    """A total-order key of a value where null equals null and NaN equals NaN."""
    col = F.col(c)
    if c in DOUBLE_COLUMNS:
        return F.struct(col.isNull().alias("n"), F.isnan(col).alias("nan"),
                        F.nanvl(col, F.lit(None).cast("double")).alias("v"))
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def vm_duplicate_report(vms: DataFrame) -> DataFrame:
    """VM ids on two or more rows: rows, distinct versions, and the columns
    whose values differ, in table column order."""
    keys = {c: _key(c) for c in VMTABLE_COLUMNS}
    agg = vms.groupBy("vmid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[k.alias(c) for c, k in keys.items()])).alias("versions"),
        *[F.min(k).alias(f"_lo_{c}") for c, k in keys.items()],
        *[F.max(k).alias(f"_hi_{c}") for c, k in keys.items()],
    ).filter(F.col("rows") >= 2)
    differing = F.array_compact(F.array(*[
        F.when(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(c)) for c in VMTABLE_COLUMNS]))
    return agg.select("vmid", "rows", "versions", differing.alias("differing_columns"))


def _enc_sql(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"coalesce(CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END, '<null>')"
    return f"coalesce(CAST({c} AS VARCHAR), '<null>')"


VM_DUPLICATE_REPORT_SQL = f"""
SELECT vmid, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ({", ".join(_enc_sql(c) for c in VMTABLE_COLUMNS)})) AS BIGINT) AS versions,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT {_enc_sql(c)}) > 1 THEN '{c}' END"
                               for c in VMTABLE_COLUMNS)}], lambda x: x IS NOT NULL) AS differing_columns
FROM vmtable GROUP BY vmid HAVING count(*) >= 2
"""


def vm_rule_broken() -> Column:
    """The first rule a VM row breaks, or null for a good row."""
    cpu_bad = None
    for c in ["maxcpu", "avgcpu", "p95maxcpu"]:
        v = F.col(c)
        bad = v.isNull() | F.isnan(v) | (v < 0) | (v > 100)
        cpu_bad = bad if cpu_bad is None else cpu_bad | bad
    cpu_bad = cpu_bad | (F.col("avgcpu") > F.col("maxcpu"))
    bucket_bad = (~F.coalesce(F.col("vmcorecountbucket").isin(*CORE_TOKENS), F.lit(False))
                  | ~F.coalesce(F.col("vmmemorybucket").isin(*MEMORY_TOKENS), F.lit(False)))
    return (F.when(F.col("vmdeleted").isNull(), "missing_end")
            .when(F.col("vmdeleted") < F.col("vmcreated"), "end_before_start")
            .when(bucket_bad, "bad_bucket")
            .when(F.col("vmcategory").isNull(), "missing_category")
            .when(cpu_bad, "bad_cpu"))


def validate_vms(vms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``)."""
    checked = vms.select(*VMTABLE_COLUMNS, vm_rule_broken().alias("reason"))
    return (checked.filter(F.col("reason").isNull()).drop("reason"),
            checked.filter(F.col("reason").isNotNull()))


def vm_table_validate(vms: DataFrame, clean_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Bad rows (vmid, vmcreated, reason); with paths given, good rows and
    full bad rows are written as Parquet tables."""
    good, bad = validate_vms(vms)
    if clean_path:
        good.write.mode("overwrite").parquet(clean_path)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return bad.select("vmid", "vmcreated", "reason")


def _cpu_bad_sql() -> str:
    parts = [f"{c} IS NULL OR isnan({c}) OR {c} < 0 OR {c} > 100" for c in ["maxcpu", "avgcpu", "p95maxcpu"]]
    return " OR ".join(parts) + " OR avgcpu > maxcpu"


VM_TABLE_VALIDATE_SQL = f"""
SELECT vmid, vmcreated, reason FROM (
  SELECT vmid, vmcreated,
    CASE WHEN vmdeleted IS NULL THEN 'missing_end'
         WHEN vmdeleted < vmcreated THEN 'end_before_start'
         WHEN coalesce(vmcorecountbucket IN ({", ".join(repr(t) for t in CORE_TOKENS)}), false) = false
           OR coalesce(vmmemorybucket IN ({", ".join(repr(t) for t in MEMORY_TOKENS)}), false) = false
           THEN 'bad_bucket'
         WHEN vmcategory IS NULL THEN 'missing_category'
         WHEN {_cpu_bad_sql()} THEN 'bad_cpu' END AS reason
  FROM vmtable) WHERE reason IS NOT NULL
"""


def run_vm_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return vm_duplicate_report(read_table(spark, base_dir, "vmtable"))


def run_vm_table_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "vm_validate")
    vm_table_validate(read_table(spark, base_dir, "vmtable"), work + "/clean_vms",
                      work + "/quarantine")
    return spark.read.parquet(work + "/quarantine").select("vmid", "vmcreated", "reason")
