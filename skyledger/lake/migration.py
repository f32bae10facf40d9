"""Migrate a legacy lake containing only message fields to a schema with site coordinates, IDs and lineage."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.lake.inspection import describe_readings, verify_write
from skyledger.lake.series import observed_date
from skyledger.lake.store import open_dated_lake, read_message_fields, fill_missing_site
from skyledger.operators.merging import by_date
from skyledger.operators.numbering import number_rows
from skyledger.operators.skew import join_lookup
from skyledger.schemas import DEFAULT_LATITUDE, DEFAULT_LONGITUDE, SITE_KEY
from skyledger.sources.folders import Folder, materialize, temporary_tables


def migrate_lake(
    old: Folder,
    new: Folder,
    site: tuple[Decimal, Decimal] = (DEFAULT_LATITUDE, DEFAULT_LONGITUDE),
    migrated_at: datetime | None = None,
) -> DataFrame:
    """Copy unmigrated files from `old` to the date-partitioned lake `new`, and return that lake as `lake_readings`.

    Source files contain the six message fields and, optionally, coordinates. Rows with missing coordinates are
    counted, previewed and summarized, then backfilled with `site`. The write commits atomically, and only if the
    staged row count matches for every source file, so the job is safe to interrupt or rerun. Source files are
    never modified.
    """
    source_df = read_message_fields(old)
    lake = open_dated_lake(new)
    missing_site_df = source_df.filter("latitude IS NULL OR longitude IS NULL").drop(
        *SITE_KEY
    )
    verify_write(missing_site_df, preview_rows=20)
    describe_readings(missing_site_df).show(truncate=False)

    with temporary_tables():
        pending_counts = materialize(
            _rows_per_file(source_df).join(
                _rows_per_file(lake.read()), "source_file", "left_anti"
            )
        )

        def validate_row_counts(staging_dir: Folder) -> None:
            staged_counts = _rows_per_file(
                staging_dir.spark.read.schema(lake.schema).parquet(staging_dir.path)
            )
            if mismatch := pending_counts.exceptAll(staged_counts).first():
                raise RuntimeError(
                    f"{mismatch.source_file} would not keep its {mismatch['count']} rows"
                )

        if not pending_counts.isEmpty():
            (first_id,) = (
                lake.read().agg(F.coalesce(F.max("reading_id") + 1, F.lit(0))).first()
            )
            pending_df = join_lookup(
                source_df,
                pending_counts,
                ["source_file"],
                source_df.columns,
                "left_semi",
            )
            migrated_df = number_rows(
                fill_missing_site(pending_df, site), "reading_id", first_id
            ).select(
                "*",
                observed_date(),
                F.lit(migrated_at or F.current_timestamp()).alias("ingested_at"),
            )
            lake.append(
                by_date(migrated_df, "observed_date"), before_commit=validate_row_counts
            )
    return lake.read().drop("observed_date")


def _rows_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file").count()
