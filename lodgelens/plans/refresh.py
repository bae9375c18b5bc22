"""End-to-end refresh pipelines, from the delivered sheets to the dashboard mart."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgelens import schemas
from lodgelens.clock import DEFAULT_RUN_AT
from lodgelens.plans.deliveries import hotel_delivery_upsert, review_delivery_upsert
from lodgelens.plans.enrichment import enrich_missing_photos, enrich_photos
from lodgelens.plans.loading import load_and_rate_hotels
from lodgelens.plans.mart import MART_TABLE, dashboard_mart
from lodgelens.plans.metrics import hotel_metrics_rebuild, upsert_hotel_metrics
from lodgelens.plans.origins import country_stats
from lodgelens.plans.scoring import score_backfill
from lodgelens.sources.changes import read_changes_since
from lodgelens.sources.sheets import compute_delivery_id
from lodgelens.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the warehouse from the two sheets: load, score, measure, enrich, count and publish.

    The mart is replaced last, so the dashboard shows the old one until the new one is whole.
    Given the same arguments and inputs, a stopped run goes on after its last finished stage; a
    stage that was cut short is repeated, which leaves the same tables. Returns the mart.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.create_namespace()
    plan_args = (spark, data_dir, warehouse.root.path)

    def load_and_score() -> None:
        load_and_rate_hotels(
            *plan_args, run_at=run_at, date_formats=date_formats, score=True
        )

    def rebuild_photos() -> None:
        warehouse.table("hotel_photos").create(schemas.PHOTOS)
        enrich_photos(*plan_args, run_at=run_at)

    stages = {
        "load_and_rate_hotels": load_and_score,
        "upsert_hotel_metrics": lambda: upsert_hotel_metrics(*plan_args),
        "enrich_photos": rebuild_photos,
        "country_stats": lambda: country_stats(*plan_args),
        "dashboard_mart": lambda: dashboard_mart(*plan_args, rebuild_metrics=False),
    }
    run_fingerprint = {
        "run_at": run_at.isoformat(),
        **_get_delivery_fingerprint(warehouse, date_formats),
        **{
            name: read_changes_since(warehouse, name).mark
            for name in ("photo_searches", "english_lexicon")
        },
    }
    _run_stages(warehouse, "full_refresh", run_fingerprint, stages)
    return warehouse.read(MART_TABLE)


def delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = DEFAULT_RUN_AT,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Apply a delivery to the existing warehouse: upsert, score, aggregate, enrich and publish.

    A new warehouse is first bootstrapped from the base tables in ``data_dir``, including an initial
    mart. Rows without an id are quarantined, only unscored reviews are scored, and only hotels
    without photos are enriched. Metrics and origins are rebuilt, so only the latest version of an
    updated review is counted. The mart is published last and returned.

    A delivery is identified by its files, not by ``run_at``. An interrupted run resumes after its
    last completed stage, unless another delivery ran in between. Reapplying a delivery produces
    the same mart.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.adopt("hotels_core", "hotel_reviews", "hotel_photos")
    plan_args = (spark, data_dir, warehouse.root.path)

    def publish_initial_mart() -> None:
        is_new = not warehouse.own_table(MART_TABLE).exists()
        if is_new:
            country_stats(*plan_args)
            dashboard_mart(*plan_args)
        warehouse.report("first_mart", published=is_new)

    def upsert_reviews() -> None:
        review_delivery_upsert(
            *plan_args, run_at=run_at, date_formats=date_formats, unscored_apart=True
        )

    stages = {
        "first_mart": publish_initial_mart,
        "hotel_delivery_upsert": lambda: hotel_delivery_upsert(
            *plan_args, run_at=run_at
        ),
        "review_delivery_upsert": upsert_reviews,
        "score_backfill": lambda: score_backfill(*plan_args),
        "hotel_metrics_rebuild": lambda: hotel_metrics_rebuild(*plan_args),
        "country_stats": lambda: country_stats(*plan_args),
        "enrich_missing_photos": lambda: enrich_missing_photos(
            *plan_args, run_at=run_at
        ),
        "dashboard_mart": lambda: dashboard_mart(*plan_args, rebuild_metrics=False),
    }
    _run_stages(
        warehouse,
        "delivery_refresh",
        _get_delivery_fingerprint(warehouse, date_formats),
        stages,
    )
    return warehouse.read(MART_TABLE)


def _get_delivery_fingerprint(
    warehouse: Warehouse, date_formats: Sequence[str]
) -> dict:
    """Fingerprint a delivery by the files of both sheets and the date formats used to read them."""
    sheets = ("raw_hotels", "raw_reviews")
    ids = {
        name: compute_delivery_id(warehouse.spark, warehouse.data_dir, name)
        for name in sheets
    }
    return ids | {"date_formats": list(date_formats)}


def _run_stages(
    warehouse: Warehouse,
    job: str,
    run_fingerprint: dict,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run the stages in order, skipping any completed by an interrupted attempt at the same run."""
    journal = warehouse.journal(job)
    checkpoint = journal.last or {}
    can_resume = checkpoint.get("run") == run_fingerprint and len(
        checkpoint["finished"]
    ) < len(stages)
    completed_stages = checkpoint["finished"] if can_resume else {}
    for name, run_stage in stages.items():
        if name not in completed_stages:
            run_stage()
            completed_stages = completed_stages | {name: warehouse.last_report(name)}
            journal.add({"run": run_fingerprint, "finished": completed_stages})
    warehouse.report(job, **completed_stages)
