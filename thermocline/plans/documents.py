"""Document jobs over a data root: page text, discussions and climate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.timeutil import iso_instant
from thermocline.operators import bulletins as BU
from thermocline.operators import climate as CL
from thermocline.operators import discussions as DI
from thermocline.session import materialized, sized_broadcast, use_utc
from thermocline.sources.sinks import insert_if_absent
from thermocline.sources.tables import read_table


def pages(spark: SparkSession, root: str, product: str | None = None,
          page_ids: DataFrame | None = None) -> DataFrame:
    """Fetched pages, spread over every core when the scan yields too few partitions.

    Page text work is CPU-bound regular expressions; a handful of large
    input files would otherwise run it in a handful of tasks. When the scan
    already has enough partitions no shuffle is added.
    """
    use_utc(spark)
    p = read_table(spark, root, "bulletin_pages")
    cores = spark.sparkContext.defaultParallelism
    few_partitions = p.rdd.getNumPartitions() < cores
    if product is not None:
        p = p.filter(F.col("product") == product)
    if page_ids is not None:
        p = p.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    if few_partitions:
        p = p.repartition(cores, "page_id")
    return p


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return sized_broadcast(read_table(spark, root, "stations").select(
        F.col("station_id").alias("station"), "iata", "time_zone"))


def extract_preformatted(spark: SparkSession, root: str) -> DataFrame:
    return BU.extract_preformatted(pages(spark, root)).select("page_id", "has_pre", "text")


def discussions(spark: SparkSession, root: str, page_ids: DataFrame | None = None) -> DataFrame:
    """Every discussion page (or those in ``page_ids``) with its cleaning, issue time and sections."""
    return BU.discussion_fields(pages(spark, root, "AFD", page_ids))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return BU.clean_bulletins(pages(spark, root, "AFD"))


def clean_bulletins(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("page_id", "station", "fetched_at", "text", "reject_reason")


def parsed_discussions(spark: SparkSession, root: str, page_ids: DataFrame | None = None) -> DataFrame:
    """The discussions without their full texts, parsed once and stored, for jobs that use them several times."""
    return materialized(discussions(spark, root, page_ids).drop("text"))


def stamp_bulletins(spark: SparkSession, root: str) -> DataFrame:
    return BU.stamp_bulletins(discussions(spark, root)).select("page_id", "station", "issued_at_utc", "reject_reason")


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Every polled discussion page: its issue time, or why it was rejected."""
    return parsed.withColumn("reject_reason", F.coalesce("clean_reason", "stamp_reason"))


def discussion_ingest(spark: SparkSession, root: str) -> DataFrame:
    return DI.poll_statuses(with_reject_reason(parsed_discussions(spark, root)))


def discussion_sections(spark: SparkSession, root: str) -> DataFrame:
    return BU.discussion_sections(discussions(spark, root)).select("page_id", "short_term", "aviation", "reject_reason")


def filtered_sections(spark: SparkSession, root: str, parsed: DataFrame) -> DataFrame:
    """Accepted discussions with both sections and their station-relevant parts."""
    s = BU.discussion_sections(parsed).filter(F.col("reject_reason").isNull()).join(_stations(spark, root), "station")
    return BU.station_blocks(BU.filter_relevant_lines(s))


def filter_relevant_lines(spark: SparkSession, root: str) -> DataFrame:
    s = BU.discussion_sections(discussions(spark, root)).filter(F.col("reject_reason").isNull())
    return BU.filter_relevant_lines(s).select("page_id", "short_term_filtered")


def extract_station_blocks(spark: SparkSession, root: str) -> DataFrame:
    return filtered_sections(spark, root, discussions(spark, root)).select("page_id", "station", "aviation_station_text")


def report_texts(spark: SparkSession, root: str) -> DataFrame:
    cli = BU.extract_preformatted(pages(spark, root, "CLI"))
    return cli.join(_stations(spark, root).select("station", "time_zone"), "station")


def reports(spark: SparkSession, root: str) -> DataFrame:
    return CL.parse_climate_reports(report_texts(spark, root))


def parse_climate_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports(spark, root).select(*CL.REPORT_COLUMNS)


def canonical_reports(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One report per station and day; with ``as_of`` (an ISO instant) only the day before it, which must exist."""
    found = CL.canonical_reports(reports(spark, root))
    if as_of is not None:
        found = CL.previous_day_reports(found, iso_instant(F.lit(as_of)))
    return found.select(*CL.REPORT_COLUMNS)


def climate_sections(spark: SparkSession, root: str) -> DataFrame:
    return CL.section_bodies(reports(spark, root))


def climate_values(spark: SparkSession, root: str) -> DataFrame:
    return CL.typed_values(CL.section_bodies(reports(spark, root)))


def climate_report_scrape(spark: SparkSession, root: str) -> DataFrame:
    stored, _ = CL.daily_runs(reports(spark, root))
    return stored.select(*CL.REPORT_COLUMNS)


def run_climate_report_scrape(spark: SparkSession, root: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Store each run's canonical report once (first write wins); return what was written and failed runs."""
    picks, failed = CL.daily_runs(reports(spark, root))
    written = insert_if_absent(picks.select(*CL.REPORT_COLUMNS), store, ["station", "summary_date"])
    return written, failed
