"""Send pending photo searches and log the responses."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
)

from lodgelens import schemas
from lodgelens.operators.photos import HTTP_OK, get_pending_searches
from lodgelens.sources import photo_service
from lodgelens.sources.tables import Table
from lodgelens.sources.warehouse import UnfinishedJob, Warehouse
from lodgelens.staging import WriteResult, stage


def fetch_open_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    service: photo_service.PhotoService,
    requests_per_second: float = photo_service.DEFAULT_REQUESTS_PER_SECOND,
    workers: int = 8,
    searches_per_wave: int = 2_000,
) -> DataFrame:
    """Send the pending searches and append every response to ``photo_searches``.

    Searches are sent in batches, ordered by fewest failures, then most hotels. Each batch is
    committed to the log, so an interrupted run or lost executor repeats at most part of one batch.
    An empty result moves its hotels to their next fallback query, so pending searches are recomputed
    until no request succeeds. If any are still pending, the service is considered unavailable and
    the job fails after saving its log and report. Returns the requests made.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    hotels = warehouse.read("hotels_core")
    search_log = warehouse.table("photo_searches")
    if not search_log.exists():
        search_log.create(schemas.PHOTO_SEARCHES)
    (initial_max_id,) = (
        search_log.read().agg(coalesce(F.max("request_id"), lit(0))).first()
    )

    def send(searches: DataFrame) -> DataFrame:
        return photo_service.send_searches(
            searches, service, workers, requests_per_second
        )

    batches = []
    while True:
        pending = stage(get_pending_searches(hotels, search_log.read()))
        last_id = batches[-1].figures["last_id"] if batches else initial_max_id
        new_batches = list(
            _send_in_batches(pending, send, search_log, last_id, searches_per_wave)
        )
        batches += new_batches
        if not any(batch.figures["answered"] for batch in new_batches):
            break

    warehouse.report(
        "fetch_open_searches",
        requests=sum(batch.rows for batch in batches),
        answered=sum(batch.figures["answered"] for batch in batches),
        finished=not pending.rows,
    )
    if pending.rows:
        raise UnfinishedJob(
            f"the service stopped answering, with {pending.rows} searches still open"
        )
    return search_log.read().filter(col("request_id") > initial_max_id)


def _send_in_batches(
    pending: WriteResult,
    send: Callable[[DataFrame], DataFrame],
    search_log: Table,
    last_id: int,
    batch_size: int,
) -> Iterator[WriteResult]:
    """Send, log and yield batches with ids above ``last_id``, stopping if a whole batch fails."""
    is_new_request = col("request_id") > last_id
    for _ in range(math.ceil(pending.rows / batch_size)):
        unsent = pending.frame.join(
            search_log.read().filter(is_new_request), "query_text", "left_anti"
        )
        prioritized = unsent.orderBy(
            "failed_requests", desc("hotel_count"), "query_text"
        )
        request_id = (
            monotonically_increasing_id() * photo_service.MAX_ATTEMPTS + last_id + 1
        )
        batch = search_log.append(
            send(
                prioritized.limit(batch_size).select(
                    request_id.alias("request_id"), "query_text"
                )
            ),
            answered=count_if(col("status_code") == HTTP_OK),
            last_id=F.max("request_id"),
        )
        yield batch
        if not batch.figures["answered"]:
            return
        last_id = batch.figures["last_id"]
