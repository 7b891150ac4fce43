"""Helpers for starting, awaiting and stopping streaming queries.

Every ``start_*`` function in this package takes a checkpoint directory and a trigger interval,
``every``. With an interval such as ``"30 seconds"``, the query runs until it is stopped. Without
one, it processes all available messages and terminates, which suits scheduled jobs. Both modes
resume from the checkpoint.
"""

import logging
import signal
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skygauge.sources.files import Location
from skygauge.sources.tables import create_empty_dataframe

logger = logging.getLogger(__name__)

# Receives a micro-batch and its commit ID, which is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]

# For state with one row per day, hour or code. Each partition writes a file per batch, so a
# cluster's thousands of shuffle partitions would cost far more than the state itself.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

# For state that grows with the number of stations or messages and should live on executor disks.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
    session: SparkSession | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``handler`` at least once.

    If the stream is stateful, ``handler`` must fully consume every batch, including replayed ones.
    The handler runs in ``session``, which is required if the stream uses a separately configured
    session.
    """
    spark = session or stream.sparkSession
    writer_id = _get_writer_id(Location(spark, checkpoint))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        # A stateful stream's session disables adaptive query execution, and therefore the splitting
        # of skewed partitions. The union rebinds the batch to the caller's session.
        handler(
            create_empty_dataframe(spark, dict(batch_df.dtypes)).union(batch_df),
            f"{writer_id}-{batch_id:010}",
        )
        logger.info(
            "%s: batch %d took %.1f s",
            checkpoint,
            batch_id,
            time.monotonic() - start_time,
        )

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(handle_batch),
        checkpoint,
        every,
    )


def parse_batch_number(commit_id: str) -> int:
    """Extract the zero-based batch number from a :func:`start_foreach_batch` commit ID."""
    return int(commit_id.rpartition("-")[2])


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On failure, Ctrl-C or SIGTERM, stop them all first."""
    active_queries = list(queries)
    with _defer_signals() as received_signals:
        try:
            while active_queries and not received_signals:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _defer_signals() -> Iterator[list[int]]:
    """Record SIGINT and SIGTERM, and re-raise the first signal when the block exits.

    Handling a signal immediately would break the JVM call it interrupts.
    """
    received_signals: list[int] = []
    is_main_thread = threading.current_thread() is threading.main_thread()
    previous_handlers = {
        signum: signal.signal(signum, lambda sig, _: received_signals.append(sig))
        for signum in (signal.SIGINT, signal.SIGTERM)
        if is_main_thread and signal.getsignal(signum) not in (None, signal.SIG_IGN)
    }
    try:
        yield received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if received_signals:
        signal.raise_signal(received_signals[0])
        raise InterruptedError("the queries were stopped before they had ended")


def _get_writer_id(checkpoint: Location) -> str:
    """Get or create the ID stored with the checkpoint, used to make its batch numbers unique."""
    id_file = checkpoint / "writer"
    if not id_file.exists():
        id_file.write_text(uuid.uuid4().hex)
    return id_file.read_text()
