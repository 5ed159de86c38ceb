"""Jobs over the landing zone: checksum verification, archive scans, layout checks, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions import CENSUS_MUNICIPALITY_ALIASES, CENSUS_SCHOOL_ALIASES, FACILITY_FLAGS, facility_flag
from boletim.sources import landed as raw
from boletim.sources import tables
from boletim.sources.storage import path_exists, run_folder

STAGED_COLUMNS = ("source_path", "ano", *raw.EXAM_LAYOUT)


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed file and unmatched manifest row."""
    return raw.verify_checksums(tables.landed_files(spark, data_dir), tables.manifest(spark, data_dir))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the CSV members of every landed ZIP archive."""
    archives = tables.landed_files(spark, data_dir).where(F.lower("path").endswith(".zip"))
    cols = ("NU_INSCRICAO", "CO_MUNICIPIO_PROVA", "CO_ESCOLA", "NU_NOTA_MT", "NU_NOTA_REDACAO")
    return raw.parse_landed(archives, cols)


def landed_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of every landed CSV against the declared exam layout."""
    return raw.layout_check(tables.landed_files(spark, data_dir))


def _list_rejected(rejected: DataFrame, quarantine_path: str) -> None:
    """Add the rejected files that the quarantine table does not list yet with the same status."""
    spark = rejected.sparkSession
    if path_exists(spark, quarantine_path):
        listed = spark.read.parquet(quarantine_path).select("path", "status").distinct()
        rejected = rejected.join(listed, ["path", "status"], "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(quarantine_path)


def _not_staged(files: DataFrame, staged_path: str) -> DataFrame:
    """The files of which the staged table has no rows yet."""
    spark = files.sparkSession
    if not path_exists(spark, staged_path):
        return files
    done = spark.read.parquet(staged_path).select(F.col("source_path").alias("path")).distinct()
    return files.join(done, "path", "left_anti")


def stage_verified(
    landed: DataFrame,
    manifest: DataFrame,
    staged_path: str,
    quarantine_path: str,
    report_path: str,
) -> DataFrame:
    """Stage the rows of landed files that pass checksum verification, each file once.

    Checksums are verified before any file is parsed: the check report is
    written once (`report_path`), rejected files are listed with their
    status in the quarantine table, and only files whose digest matched
    are parsed.  Files already in the staged table are skipped, so a rerun
    stages nothing twice.  Returns the staged table as read back.
    """
    spark = landed.sparkSession
    raw.verify_checksums(landed, manifest).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    rejected = report.where(F.col("status") != "ok")
    _list_rejected(rejected, quarantine_path)
    accepted = landed.join(report.where(F.col("status") == "ok").select("path"), "path", "left_semi")
    rows = raw.parse_landed(_not_staged(accepted, staged_path)).select(
        F.col("path").alias("source_path"), raw.year_from_path(F.col("path")).alias("ano"), *raw.EXAM_LAYOUT
    )
    rows.write.mode("append").partitionBy("ano").parquet(staged_path)
    return spark.read.parquet(staged_path).select(*STAGED_COLUMNS)


def raw_exam_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify, parse and stage every landed exam file; return the staged rows."""
    folder = run_folder(spark, "landing_load")
    return stage_verified(
        tables.landed_files(spark, data_dir),
        tables.manifest(spark, data_dir),
        f"{folder}/staged_exam",
        f"{folder}/quarantine",
        f"{folder}/checksum_report",
    )


CENSUS_TEXTS = ("NO_ENTIDADE", "NO_MUNICIPIO", "SG_UF", "NU_CEP", "TP_DEPENDENCIA", "QT_MATRICULAS")
CENSUS_ALIASES = {"CO_ESCOLA": CENSUS_SCHOOL_ALIASES, "codigo_municipio": CENSUS_MUNICIPALITY_ALIASES}


def stage_census(landed: DataFrame, staged_path: str, quarantine_path: str) -> DataFrame:
    """Stage the schools of landed census files whose bytes match their listed SHA-256, each file once.

    Files without a listed checksum, or with another one, are listed in the
    quarantine table and not parsed.  Names of the school and municipality
    columns change over the years; a CSV without either gives no rows.  A
    facility column that a file lacks leaves its flag NULL.
    """
    digest = F.sha2("content", 256)
    status = (
        F.when(F.col("listed_sha256").isNull(), "unlisted").when(F.lower("listed_sha256") == digest, "ok").otherwise("mismatch")
    )
    checked = landed.withColumn("status", status)
    _list_rejected(checked.where(F.col("status") != "ok").select("path", "status", "listed_sha256"), quarantine_path)
    rows = raw.parse_landed(
        _not_staged(checked.where(F.col("status") == "ok"), staged_path),
        [*CENSUS_ALIASES, *CENSUS_TEXTS, *FACILITY_FLAGS],
        aliases=CENSUS_ALIASES,
        required=list(CENSUS_ALIASES),
        keep_empty=list(FACILITY_FLAGS),
    )
    staged = rows.select(
        F.col("path").alias("source_path"),
        raw.year_from_path(F.col("path"), "censo").alias("ano"),
        *CENSUS_ALIASES,
        *CENSUS_TEXTS,
        *[F.when(F.col(name).isNotNull(), facility_flag(name)).alias(flag) for name, flag in FACILITY_FLAGS.items()],
    )
    staged.write.mode("append").partitionBy("ano").parquet(staged_path)
    return landed.sparkSession.read.parquet(staged_path).select(*staged.columns)


def raw_census_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify, parse and stage every landed census file; return the staged schools."""
    folder = run_folder(spark, "census_landing")
    landed = tables.read_table(spark, data_dir, tables.LANDED_CENSUS)
    return stage_census(landed, f"{folder}/staged_census", f"{folder}/quarantine")


__all__ = ["landed_layout_check", "raw_census_landing_load", "raw_exam_landing_load", "stage_census", "stage_verified", "verify_checksums", "zip_csv_scan"]
