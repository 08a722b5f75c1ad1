"""Delivering built resources to a resource server, one recorded outcome per request row.

A request row names the tenant, resource type, method (``create``,
``replace`` or ``delete``), the resource id (for replace and delete) and the
JSON body (for create and replace).  ``deliver`` sends the rows of each
partition in batches through a client made on the executor by
``client_factory``, so many tasks deliver in parallel and nothing passes
through the driver.  Every request row gets exactly one outcome row: the
status, the id the server holds the resource under, and an error text when
it failed.  Failures are outcomes, not exceptions, so one bad row does not
stop a load.

Resource ids built by this library are deterministic, so ``replace`` with
the built id is an upsert and a retried task repeats the same requests
without creating duplicates.

``write_drops`` serves servers that import bulk files: the same outcomes, and
the well-formed requests as files of JSON lines.  Spark's committer makes them
visible when all tasks have finished, and a lost or repeated task leaves none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METHODS = ("create", "replace", "delete")
STATUS = {"create": 201, "replace": 200, "delete": 204}

OUTCOME_FIELDS = ("tenant string, resource_type string, method string, resource_id string, "
                  "ok boolean, status int, error string")


class ResourceClient(Protocol):
    def send(self, requests: list[dict]) -> list[dict]:
        """Send requests; return one outcome dict (ok, status, resource_id, error) per request."""


def with_outcome(requests: DataFrame) -> DataFrame:
    """Requests with the outcome a bulk import gives them: ``ok``, ``status`` and ``error``.

    ``resource_id`` is the id the server will hold the resource under: that of
    the request, else of the body, else a hash of the body.
    """
    method, body, held = F.col("method"), F.col("body"), F.coalesce(F.col("resource_id"), F.lit("")) != ""
    error = (F.when(~F.coalesce(method.isin(*METHODS), F.lit(False)), F.concat(F.lit("unknown method "), F.coalesce(method, F.lit("null"))))
             .when(method.isin("replace", "delete") & ~held, F.concat(method, F.lit(" needs a resource id")))
             .when(method == "delete", None)
             .when(F.try_parse_json(body).isNull(), "body is not JSON")
             .when(~F.get_json_object(body, "$.resourceType").eqNullSafe(F.col("resource_type")), "body resourceType does not match"))
    status = F.when(F.col("error").isNotNull(), 400)
    for name, code in STATUS.items():
        status = status.when(method == name, code)
    made = F.when(F.col("ok") & ~held, F.coalesce(F.get_json_object(body, "$.id"), F.sha2(body, 256))).otherwise(F.col("resource_id"))
    return (requests.withColumn("error", error).withColumn("ok", F.col("error").isNull())
            .withColumn("status", status).withColumn("resource_id", made))


def write_drops(requests: DataFrame, path: str, key: Sequence[str], max_records: int = 10_000) -> DataFrame:
    """Write the well-formed requests as JSON lines under ``path/drops``, by tenant, type and method.

    Returns one outcome per request, kept under ``path/outcomes``, so reading
    it again sends nothing again.  ``path`` is a new folder for each load.
    """
    outcomes = f"{path}/outcomes"
    judged = with_outcome(requests).select(*key, "tenant", "resource_type", "method", "resource_id", "ok", "status", "error", "body")
    judged.write.parquet(outcomes)
    judged = requests.sparkSession.read.schema(judged.schema).parquet(outcomes)
    # Line breaks in valid JSON stand between its parts only.
    resource = F.coalesce(F.translate("body", "\n\r", "  "), F.lit("null"))
    start = F.to_json(F.struct("method", F.col("resource_id").alias("id")))
    line = F.concat(F.rtrim(start, F.lit("}")), F.lit(',"resource":'), resource, F.lit("}"))
    (judged.where("ok").select("tenant", "resource_type", "method", line.alias("value"))
     .write.partitionBy("tenant", "resource_type", "method").option("maxRecordsPerFile", max_records).text(f"{path}/drops"))
    return judged.drop("body")


def _send_partitions(batches: Iterator[pd.DataFrame], client_factory: Callable[[], ResourceClient],
                     key: Sequence[str], batch_size: int) -> Iterator[pd.DataFrame]:
    client = client_factory()
    for pdf in batches:
        for start in range(0, len(pdf), batch_size):
            chunk = pdf.iloc[start:start + batch_size]
            requests = [{k: (None if pd.isna(v) else v) for k, v in row.items()}
                        for row in chunk.to_dict("records")]
            outcomes = client.send(requests)
            if len(outcomes) != len(requests):
                outcomes = [{"ok": False, "status": None, "resource_id": r.get("resource_id"),
                             "error": "client returned a different number of outcomes"} for r in requests]
            out = chunk[[*key, "tenant", "resource_type", "method"]].copy()
            out["resource_id"] = [o.get("resource_id") for o in outcomes]
            out["ok"] = [bool(o.get("ok")) for o in outcomes]
            out["status"] = pd.array([o.get("status") for o in outcomes], dtype="Int32")
            out["error"] = [o.get("error") for o in outcomes]
            yield out


def deliver(requests: DataFrame, client_factory: Callable[[], ResourceClient], key: Sequence[str],
            path: str, batch_size: int = 100) -> DataFrame:
    """Send every request row through a client made on each executor; one outcome row per request.

    Requests are sent once, now; their outcomes are kept under ``path``, a new folder for each load.

    ``requests`` has ``key`` columns plus ``tenant``, ``resource_type``,
    ``method``, ``resource_id`` and ``body``.  The outcome keeps ``key``.
    """
    key_fields = ", ".join(f"`{k}` {requests.schema[k].dataType.simpleString()}" for k in key)
    schema = f"{key_fields}, {OUTCOME_FIELDS}"
    columns = [*key, "tenant", "resource_type", "method", "resource_id", "body"]
    outcomes = requests.select(*columns).mapInPandas(
        lambda it: _send_partitions(it, client_factory, list(key), batch_size), schema)
    outcomes.write.parquet(path)
    return requests.sparkSession.read.schema(outcomes.schema).parquet(path)
