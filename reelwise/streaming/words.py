"""Streaming word counts over incoming text files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.operators.words import word_counts
from reelwise.sources.store import DraftVersion, Store, Table
from reelwise.streaming.sink import publish_batches

WORD_COUNTS = Table("word_counts", "word STRING, word_count BIGINT", key=("word",))


def track_word_counts(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain word counts for `line_text` in `WORD_COUNTS`.

    The state store holds the running counts, and each micro-batch writes only the updated counts.
    """

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        draft.add(WORD_COUNTS, batch)

    counts = word_counts(lines, "line_text")
    return publish_batches(
        counts, store, "word_counts", apply_batch, interval, "update"
    )
