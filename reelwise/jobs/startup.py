"""Startup job that bootstraps a site from raw CSV files to published recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelwise.jobs import layout
from reelwise.jobs.ingest import (
    CATALOG_INGEST_SPEC,
    RATINGS_INGEST_SPEC,
    IngestSpec,
    read_datasets,
)
from reelwise.jobs.models import fit_settings, record_best_rank
from reelwise.jobs.retraining import Basis, retrain_with_profiles
from reelwise.operators.profiles import signup_entries
from reelwise.operators.ratings import create_starter_profile
from reelwise.operators.statistics import compute_item_stats
from reelwise.operators.tuning import evaluate_holdout
from reelwise.runtime import run_concurrently
from reelwise.sources.store import DraftVersion, Store


def run_startup(
    store: Store,
    small_dir: str,
    complete_dir: str,
    profiles: DataFrame | None = None,
    scale: float = 1.0,
) -> DataFrame:
    """Ingest raw files, tune the rank, evaluate on a holdout, retrain with profiles and publish.

    Both directories contain files or subdirectories named `ratings*`; `complete_dir` also contains
    `movies*`. `small_dir` is only used for rank tuning and may equal `complete_dir`. `profiles`
    holds valid ratings for the target users and defaults to the anonymous account's starter
    profile. It overwrites any profiles in the store. Every fit in this store multiplies profile
    ratings, including those added later, by `scale`.

    All output is published atomically as one version, so an interrupted job can simply be rerun.
    Returns the recommendations with the selected `model_rank` and its `holdout_rmse`.
    """
    spark = store.spark
    if profiles is None:
        profiles = create_starter_profile(spark)
    rating_files = {
        "small": f"{small_dir}/ratings*",
        "complete": f"{complete_dir}/ratings*",
    }
    with store.publish() as draft:
        draft.notes.update(profile_scale=scale, data_dir=None)
        ingested_ratings, _, profiles = run_concurrently(
            spark,
            lambda: _load(draft, RATINGS_INGEST_SPEC, rating_files),
            lambda: _load_catalog(draft, f"{complete_dir}/movies*"),
            lambda: draft.write(layout.PROFILES, signup_entries(profiles)),
        )
        basis = Basis.of(draft)
        run_concurrently(
            spark,
            lambda: draft.write(layout.ITEM_STATS, compute_item_stats(basis.history)),
            lambda: record_best_rank(
                draft, ingested_ratings.filter("dataset = 'small'")
            ),
        )
        settings = fit_settings(draft)
        holdout_metrics, recommendations = run_concurrently(
            spark,
            lambda: draft.write(
                layout.HOLDOUT_SCORE, evaluate_holdout(basis.history, settings)
            ),
            lambda: retrain_with_profiles(draft, basis, profiles),
        )
    score = holdout_metrics.first()
    return recommendations.withColumns(
        {
            "model_rank": lit(score.model_rank),
            "holdout_rmse": lit(score.rmse).cast("double"),
        }
    )


def _load(draft: DraftVersion, spec: IngestSpec, paths: dict[str, str]) -> DataFrame:
    accepted = spec.load(read_datasets(draft.store.spark, paths), draft.write)
    draft.notes[spec.rejected.name] = draft.read(spec.rejected).count()
    return accepted


def _load_catalog(draft: DraftVersion, path: str) -> DataFrame:
    """Store the catalog deduplicated by movie id, keeping the first title in sort order."""
    titles = _load(draft, CATALOG_INGEST_SPEC, {"complete": path})
    return draft.write(
        layout.CATALOG, titles.groupBy("item_id").agg(F.min("title").alias("title"))
    )
