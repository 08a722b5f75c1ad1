"""payerlake: health-plan data preparation on Spark.

The library turns raw payer and provider extracts into load-ready tables:
claim lines into out-of-network price lists, payer rate files into
negotiated-rate documents, enrolment segment files into member tables,
benefit balances into deductibles, stored coverages into enrolment updates,
provider-directory drops into directory change sets, and flat clinical feeds
into linked FHIR resources.

Every job is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scans and
plan the shuffles.  Readers and writers for the landed file formats live in
``payerlake.sources`` and ``payerlake.sinks``; incremental variants built on
Structured Streaming live in ``payerlake.streaming``.
"""

__version__ = "0.1.0"
