"""WARC files written and read back, on pages made up for the test."""

from pyspark.sql import functions as F

from payerlake.llm import warc


def test_archives_round_trip(spark, tmp_path):
    warc.use_warc(spark)
    pages = [(1, "http://a/\r\n", "é" * 600), (2, None, "é" * 600), (3, "http://c/", "short"), (4, "http://d/", "short"),
             (5, "http://e/", None)]
    folder = (tmp_path / "archives").as_uri()
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.archive_records(table).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    rows = {r["n"]: r for r in read.withColumn("n", warc.page_number("record_id")).collect()}
    assert {n: r["record_type"] for n, r in rows.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert all(bytes(rows[n]["payload"]).decode() == (html or "") for n, _, html in pages if n > 1)
    assert rows[1]["refers_to"] == "urn:page:2" and rows[1]["payload_bytes"] == 1200 and rows[1]["payload"] is None
    assert read.where(F.col("record_type") == "revisit").count() == 1
    bare = spark.read.format("warc").option("payload", "false").load(folder)
    assert bare.where(F.col("payload").isNotNull()).count() == 0 and bare.agg(F.sum("payload_bytes")).first()[0] == 2410
