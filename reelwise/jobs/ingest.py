"""Ingestion of raw files into typed tables. Malformed lines are quarantined with a reason.

Each run overwrites the previous run's tables, so reloading the same files is idempotent. To ingest
files incrementally as they arrive, see `reelwise.streaming.ratings`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import layout
from reelwise.operators.parsing import drop_headers, parse_catalog, parse_ratings
from reelwise.operators.ratings import RATING_COLUMNS, downcast_ids
from reelwise.runtime import cached
from reelwise.sources.files import label_datasets, read_lines
from reelwise.sources.store import Store, Table


@dataclass(frozen=True)
class IngestSpec:
    """The parser for one file type, and the target tables for its accepted and rejected lines."""

    parse: Callable[[DataFrame], DataFrame]
    columns: list[str]
    accepted: Table
    rejected: Table

    def load(
        self, lines: DataFrame, save: Callable[[Table, DataFrame], DataFrame]
    ) -> DataFrame:
        """Parse lines once, `save` both tables and return the accepted rows from storage."""
        parsed = self.parse(drop_headers(lines)).selectExpr(
            "dataset",
            *self.columns,
            "reason",
            *(
                f"nvl2(reason, {name}, NULL) AS {name}"
                for name in ("file_name", "line_text")
            ),
        )
        with cached(parsed):
            save(self.rejected, parsed.filter("reason IS NOT NULL"))
            return save(self.accepted, parsed.filter("reason IS NULL"))


RATINGS_INGEST_SPEC = IngestSpec(
    parse_ratings, RATING_COLUMNS, layout.INGESTED_RATINGS, layout.REJECTED_RATING_LINES
)
CATALOG_INGEST_SPEC = IngestSpec(
    parse_catalog,
    ["item_id", "title"],
    layout.INGESTED_TITLES,
    layout.REJECTED_CATALOG_LINES,
)


def read_datasets(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the lines of all datasets. `folders` maps each name to a directory, file or glob."""
    return label_datasets(
        {name: read_lines(spark, path) for name, path in folders.items()}
    )


def ingest_ratings(store: Store, folders: Mapping[str, str]) -> DataFrame:
    """Load each dataset's rating CSV files, and return the stored table."""
    with store.publish() as draft:
        return RATINGS_INGEST_SPEC.load(
            read_datasets(store.spark, folders), draft.write
        )


def ingest_catalog(store: Store, folders: Mapping[str, str]) -> DataFrame:
    """Load each dataset's movie CSV files, and return the stored table."""
    with store.publish() as draft:
        return CATALOG_INGEST_SPEC.load(
            read_datasets(store.spark, folders), draft.write
        )


def conform_ratings(store: Store, ratings: DataFrame) -> DataFrame:
    """Store ratings whose ids fit in 32 bits, quarantine the rest and return the stored table."""
    accepted, rejected = downcast_ids(ratings)
    with store.publish() as draft:
        draft.write(layout.REJECTED_RATINGS, rejected)
        return draft.write(layout.CONFORMED_RATINGS, accepted)
