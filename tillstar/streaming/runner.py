"""Execution of streaming jobs over a message log.

A job is a function from a ``Stream`` to a stream writer; jobs are named ``keep_...`` after the
output they maintain. Spark checkpoints the position in the log and retries uncommitted batches.
Every sink is idempotent, so each message takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.model.record import FIELD_NAMES
from tillstar.model.star import POSITION
from tillstar.operators.appending import PositionRange
from tillstar.runtime import cached, run_concurrently
from tillstar.sources.messages import MESSAGE_DIGEST, MessageLog
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.cleaning import IS_ACCEPTED, validate_messages

MESSAGE_FEED = "messages"

_POLL_INTERVAL = "50 milliseconds"
_COUNT_EXPRS = (
    f"count_if({IS_ACCEPTED}) AS processed",
    f"count_if(NOT {IS_ACCEPTED}) AS errors",
)


def reason_by_offset(reasons: Mapping[int, str]) -> Column:
    """Look up the rejection reason for a row's ``msg_offset``, or null if there is none."""
    reason_map = create_map(*map(lit, chain(*reasons.items()))).cast(
        "map<long, string>"
    )
    return try_element_at(reason_map, "msg_offset")


@dataclass(frozen=True)
class Batch:
    """A micro-batch of messages with validation outcomes. ``span`` is None for an empty batch."""

    number: int
    messages: DataFrame
    span: PositionRange | None
    processed: int
    errors: int

    @property
    def accepted(self) -> DataFrame:
        """The accepted messages as typed records, with the offset as the position column."""
        return self.messages.filter(IS_ACCEPTED).selectExpr(
            "*", f"msg_offset AS {POSITION}"
        )

    @property
    def rejected(self) -> DataFrame:
        return self.messages.filter(f"NOT {IS_ACCEPTED}")

    def refusing(self, reasons: Mapping[int, str], log: MessageLog) -> Batch:
        """Return the batch with the accepted messages at these offsets marked as ``refused``."""
        if not reasons:
            return self
        refused = log.read().filter(col("msg_offset").isin(*reasons))
        refused = refused.select(
            "msg_offset", "payload", expr(MESSAGE_DIGEST)
        ).withColumns({"outcome": lit("refused"), "reason": reason_by_offset(reasons)})
        unchanged = self.messages.filter(~col("msg_offset").isin(*reasons))
        messages = unchanged.unionByName(refused, allowMissingColumns=True)
        count = len(reasons)
        return Batch(
            self.number,
            messages,
            self.span,
            self.processed - count,
            self.errors + count,
        )


Sink = Callable[[Batch], object]


@dataclass(frozen=True)
class CheckedSink:
    """A sink with a pre-write hook, ``admit``, that completes before any sink's write step.

    The hook may raise to abort the batch, and returns the batch to pass to the other sinks.
    """

    admit: Callable[[Batch], Batch]
    write: Sink = lambda batch: None

    def __call__(self, batch: Batch) -> None:
        self.write(batch)


@dataclass(frozen=True)
class Stream:
    """The source log, target warehouse and checkpoint folder of one job.

    Offsets are unique only within a ``feed``, so each log loaded into a warehouse needs its own
    feed name.
    """

    log: MessageLog
    target: Warehouse
    checkpoint: str
    feed: str = MESSAGE_FEED

    @cached_property
    def judged(self) -> DataFrame:
        """Messages with validation outcomes. Counts appear in query progress under ``messages``."""
        return validate_messages(self.log.stream()).observe(
            "messages", *map(expr, _COUNT_EXPRS)
        )

    def into(
        self, *sinks: Sink, fields: Collection[str] = FIELD_NAMES
    ) -> DataStreamWriter:
        """Build a writer that parses each micro-batch once and writes to all sinks concurrently.

        Every field is validated, but only ``fields`` are passed to the sinks.
        """

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            # The cache is too short-lived to benefit from compression. This setting only affects
            # the query's own session.
            messages.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", False
            )
            with cached(messages):
                summary = messages.selectExpr(
                    "min(msg_offset)", "max(msg_offset)", *_COUNT_EXPRS
                )
                first_offset, last_offset, processed, errors = summary.first()
                span = (
                    None
                    if first_offset is None
                    else PositionRange(first_offset, last_offset)
                )
                batch = Batch(batch_id, messages, span, processed, errors)
                for sink in sinks:
                    batch = (
                        sink.admit(batch) if isinstance(sink, CheckedSink) else batch
                    )
                run_concurrently(
                    messages.sparkSession, (partial(sink, batch) for sink in sinks)
                )

        unused_fields = (name for name in FIELD_NAMES if name not in fields)
        return self.judged.drop(*unused_fields).writeStream.foreachBatch(process_batch)

    def start(self, job: Job, interval: str | None = None) -> StreamingQuery:
        """Start the job, triggering every ``interval`` or, by default, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            job(self)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, job: Job, interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        query = self.start(job, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @contextmanager
    def running(self, job: Job) -> Iterator[Callable[[], None]]:
        """Run the job for the duration of the block, then process remaining messages and stop.

        Yields a function that blocks until all available messages have been processed.
        """
        query = self.start(job, _POLL_INTERVAL)

        def catch_up() -> None:
            # The first call may return early if a poll began before the latest messages arrived.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield catch_up
            catch_up()
        finally:
            query.stop()


Job = Callable[[Stream], DataStreamWriter]
