"""One ordered record of all clinical and billing events of every fed patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.functions.text import clean_id, iso_date, mdy_date, trimmed
from payerlake.plans.feeds import patient_load
from payerlake.sources.tables import read_table

# The date field of each clinical feed that counts as the event's date.
EVENT_DATES = {
    "allergy": "start_time", "condition": "start_time",
    "procedure": "start_date", "medication": "start_date", "encounter": "start_date", "coverage": "start_date",
    "explanation_of_benefit": "start_date",
    "immunization": "administered_on", "social_history": "onset_time", "diagnostic_report": "recorded_on",
}


def patient_timeline(patients: DataFrame, observations: DataFrame, clinical: DataFrame) -> DataFrame:
    """Numbered events of each patient that ``patients`` (the loaded patients) holds.

    Events are ordered by date, those without a real date last, then by feed,
    file and line.  Copies of a line are one event.  A patient's events are
    sorted in one task, which spills to disk and holds one row at a time.
    """
    def chosen(fields: dict[str, str]) -> F.Column:
        return F.coalesce(*[F.when(F.col("feed") == feed, F.col(f"{feed}.{field}")) for feed, field in fields.items()])

    lines = (clinical.where(F.col("feed").isin(*EVENT_DATES))
             .select("feed", "file_name", "line_no",
                     clean_id(chosen(dict.fromkeys(EVENT_DATES, "patient_id"))).alias("source_id"),
                     iso_date(trimmed(chosen(EVENT_DATES))).alias("event_date")))
    vital_signs = observations.select(F.lit("observation").alias("feed"), "file_name", "line_no",
                                      clean_id("patient_id").alias("source_id"),
                                      mdy_date(trimmed("recorded_on")).alias("event_date"))
    known = patients.select("source_id").distinct()
    events = lines.unionByName(vital_signs).distinct().join(known, "source_id", "left_semi")
    order = Window.partitionBy("source_id").orderBy(F.col("event_date").asc_nulls_last(), "feed", "file_name", "line_no")
    return events.select(
        "source_id", F.row_number().over(order).cast("bigint").alias("event_no"), "event_date", "feed", "file_name",
        "line_no", F.datediff("event_date", F.lag("event_date").over(order)).alias("days_since_previous"))


def patient_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Timelines of the folder's fed patients."""
    return patient_timeline(patient_load(read_table(spark, folder, "patient_feed")),
                            read_table(spark, folder, "observation_feed"), read_table(spark, folder, "clinical_feeds"))
