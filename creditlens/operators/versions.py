"""Contract versions from the register and landed files, and their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.tables import CONTRACT_COLUMNS

VERSION_FIELDS = ["client", "tenant_id", "credit", "start_date", "end_date", "ignore_flag"]


def contract_versions(register: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Every version of every contract with the interval it was current.

    ``parsed_files`` holds the valid contract files with ``landed_at``.
    Versions are ordered by their time, a register version before a file
    version at the same instant; the window is per contract, so a partition
    holds only that contract's few versions.
    """
    reg = register.select(
        "contract_id",
        F.lit("register").alias("source"),
        F.col("updated_at").alias("recorded_at"),
        F.lit(0).alias("_rank"),
        *VERSION_FIELDS,
    )
    files = parsed_files.select(
        "contract_id",
        F.lit("file").alias("source"),
        F.col("landed_at").alias("recorded_at"),
        F.lit(1).alias("_rank"),
        *VERSION_FIELDS,
    )
    w = Window.partitionBy("contract_id").orderBy("recorded_at", "_rank")
    return reg.unionByName(files).select(
        "contract_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "source",
        "recorded_at",
        F.lead("recorded_at").over(w).alias("valid_to"),
        *VERSION_FIELDS,
    )


def merge_register(register: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """The register after merging valid contract files by ``contract_id``.

    A file adds a contract that is not registered, and replaces a registered
    row when it landed at or after the row's ``updated_at``. Of several files
    for one id the latest landed wins. Merging the same files again gives the
    same register.
    """
    latest = parsed_files.groupBy("contract_id").agg(
        F.max(F.struct("landed_at", *VERSION_FIELDS)).alias("f")
    )
    joined = register.join(latest, "contract_id", "full_outer")
    take_file = F.col("f").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("f.landed_at") >= F.col("updated_at"))
    )
    cols = [F.col("contract_id")]
    for c in VERSION_FIELDS:
        cols.append(F.when(take_file, F.col(f"f.{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(take_file, F.col("f.landed_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return joined.select(*cols).select(*CONTRACT_COLUMNS)
