"""Registry of streaming jobs, each defined by a source stream, a micro-batch handler and a result view.

Jobs read from an *inbox*, a landing directory where files arrive under ``trades`` and ``book_updates`` (Parquet)
and under ``daily_files`` (gzip CSV).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapemill.sources.store import TableStore
from tapemill.sources.tables import read_table_stream
from tapemill.sources.tape_files import read_tape_stream
from tapemill.streaming import (
    book_reaction,
    book_state,
    bursts,
    candles,
    flow_alerts,
    tape_files,
    tier_totals,
    unique_trades,
)

_BATCH_CHANGE_NAME = "stream batch"


@dataclass(frozen=True)
class LiveJob:
    """A streaming job: ``feed`` reads the inbox, ``step`` applies a micro-batch, and ``view`` reads the result."""

    feed: Callable[[SparkSession, str], DataFrame]
    step: Callable[[TableStore, DataFrame], None]
    view: Callable[[TableStore], DataFrame]

    def start(
        self, spark: SparkSession, inbox: str, location: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The checkpoint is stored with the tables at ``location``, since neither is valid without the other.
        """
        writer = self.feed(spark, inbox).writeStream.option(
            "checkpointLocation", f"{location}/_checkpoint"
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.apply_once(batch_df, batch_id, location)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, spark: SparkSession, inbox: str, location: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(spark, inbox, location, availableNow=True).awaitTermination()

    def apply_once(self, batch_df: DataFrame, batch_id: int, location: str) -> None:
        """Apply a micro-batch idempotently to the tables at ``location``.

        Spark replays the last batch after a restart. The batch ID is committed atomically with its changes,
        so a replayed batch is either skipped or reapplied to the state that preceded it.
        """
        store = TableStore(batch_df.sparkSession, location)
        if not store.has_applied(_BATCH_CHANGE_NAME, batch_id):
            self.step(store, batch_df)
            store.commit(_BATCH_CHANGE_NAME, batch_id)

    def result(self, spark: SparkSession, location: str) -> DataFrame:
        """Return the result as of the latest committed batch. Safe to call while the job is running."""
        return self.view(TableStore(spark, location))


def _stream_trades(spark: SparkSession, inbox: str) -> DataFrame:
    return read_table_stream(spark, f"{inbox}/trades", "trades")


def _stream_book_updates(spark: SparkSession, inbox: str) -> DataFrame:
    return read_table_stream(spark, f"{inbox}/book_updates", "book_updates")


def _stream_daily_files(spark: SparkSession, inbox: str) -> DataFrame:
    return read_tape_stream(spark, f"{inbox}/daily_files")


def _stream_trades_and_book_updates(spark: SparkSession, inbox: str) -> DataFrame:
    return book_reaction.union_shocks_and_updates(
        _stream_trades(spark, inbox), _stream_book_updates(spark, inbox)
    )


LIVE_JOBS = {
    "tape_files": LiveJob(
        _stream_daily_files, tape_files.load_lines, tape_files.daily_totals
    ),
    "tier_cvd": LiveJob(
        _stream_trades, tier_totals.add_trades, tier_totals.current_totals
    ),
    "minute_candles": LiveJob(
        _stream_trades, candles.add_trades, candles.current_candles
    ),
    "unique_trades": LiveJob(
        _stream_trades, unique_trades.add_trades, unique_trades.passed_trades
    ),
    "flow_alerts": LiveJob(
        _stream_trades, flow_alerts.add_trades, flow_alerts.standing_alerts
    ),
    "trade_bursts": LiveJob(_stream_trades, bursts.add_trades, bursts.current_bursts),
    "book_state": LiveJob(
        _stream_book_updates, book_state.add_updates, book_state.current_book
    ),
    "trade_book_reaction": LiveJob(
        _stream_trades_and_book_updates,
        book_reaction.add_events,
        book_reaction.current_reactions,
    ),
}
