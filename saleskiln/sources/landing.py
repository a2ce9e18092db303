"""Landed sales lines and the files they came from.

``sales_landing`` holds one row per data line of a landed CSV file, every field still
text, with the ``file_id`` of the file version it came in.  ``landing_files`` holds one
row per landed file version.  A file name can land more than once (an overwrite with
corrected content); a full refresh reads only the newest version of each name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The sixteen fields of a sales line, in the standard header order; newer files add
# a seventeenth, coupon_code.
SALES_FIELDS = [
    "transaction_id", "order_date", "ship_date", "customer_id", "customer_age",
    "gender", "product_id", "product_category", "quantity", "unit_price",
    "discount_pct", "city", "state", "payment_type", "order_status", "ingestion_date",
]
OPTIONAL_FIELDS = ["coupon_code"]
ALL_FIELDS = SALES_FIELDS + OPTIONAL_FIELDS

BATCH_BYTES = 1 << 30        # size of the files that one batch of a stream takes


def batch_limit(files: int | None = None) -> dict[str, int]:
    """Options of a file stream whose batches take ``BATCH_BYTES``, or a number of files if given.

    A batch has a fixed cost, which for small files is far above that of reading them.
    """
    return {"maxBytesPerTrigger": BATCH_BYTES} if files is None else {"maxFilesPerTrigger": files}


@dataclass
class Landing:
    """The landed tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        return self.table("sales_landing")

    @property
    def files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def runs(self) -> DataFrame:
        return self.table("refresh_runs")

    @property
    def state_regions(self) -> DataFrame:
        return self.table("state_regions")

    def current_files(self) -> DataFrame:
        return current_file_versions(self.files)

    def current_lines(self, lineage: bool = True) -> DataFrame:
        """Lines of the newest version of each file name, repeats kept.

        With ``lineage`` each line gets its file's name and times, which needs a join of
        the lines with the files.  Without it the older versions' lines are removed by
        an anti join against the superseded versions only: a file name rarely lands
        twice, so that side is small, adaptive execution broadcasts it, and the lines
        are filtered where they are read instead of being shuffled.
        """
        if lineage:
            return with_file_lineage(self.lines, self.current_files())
        return self.lines.join(superseded_file_ids(self.files), "file_id", "left_anti")

    def all_lines(self) -> DataFrame:
        """Lines of every landed file version, with lineage."""
        return with_file_lineage(self.lines, self.files)


def current_file_versions(files: DataFrame) -> DataFrame:
    """Per file name the version with the latest ``modified_at``, ties to larger file_id.

    Reduced with a grouped max of a struct that carries the whole row, so Spark
    combines map-side, needs no join back, and returns one row per name however many
    versions a name has.
    """
    return _pick_version(files, F.max, ["modified_at", "file_id"])


def _pick_version(files: DataFrame, pick, order: list[str]) -> DataFrame:
    rest = [c for c in files.columns if c not in order and c != "file_name"]
    chosen = files.groupBy("file_name").agg(pick(F.struct(*order, *rest)).alias("v"))
    return chosen.select(*[F.col("v")[c].alias(c) if c != "file_name" else F.col(c)
                           for c in files.columns])


def superseded_file_ids(files: DataFrame) -> DataFrame:
    """File versions replaced by a newer version of the same name."""
    versions = files.select("file_id", "file_name", "modified_at")
    current = current_file_versions(versions).select("file_id")
    return versions.select("file_id").join(current, "file_id", "left_anti")


def with_file_lineage(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's name, arrival and modification time to each line.

    The file table has one row per landed file (hundreds to thousands of lines each),
    so adaptive execution broadcasts it when its measured size is small and falls back
    to a shuffle join when it is not.
    """
    f = files.select(
        "file_id",
        F.col("file_name").alias("_source_file"),
        F.col("arrived_at").alias("_ingested_at"),
        F.col("modified_at").alias("_file_modified_at"),
        F.col("size_bytes").alias("_file_size"),
    )
    return lines.join(f, "file_id", "inner")


def first_arrived_versions(files: DataFrame) -> DataFrame:
    """Per file name its first-arrived version (ties to the smaller file_id)."""
    return _pick_version(files, F.min, ["arrived_at", "file_id"])
