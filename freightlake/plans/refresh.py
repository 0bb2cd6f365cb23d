"""Entry point for the end-to-end batch refresh."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from freightlake.functions.rules import DEFAULT_LIMITS, RiskLimits
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.marts import write_marts
from freightlake.plans.publish import publish
from freightlake.plans.silver import merge_bronze, merge_new_bronze
from freightlake.plans.star import DateMatch, catch_up_star, write_star
from freightlake.runtime.scratch import scratch_scope
from freightlake.sources.targets import Target

log = logging.getLogger(__name__)

STAGES = ("silver", "star", "marts", "publish")


class StageFailed(RuntimeError):
    """Raised when a refresh fails at ``stage``. The original error is chained as the cause."""

    def __init__(self, stage: str):
        super().__init__(f"the refresh failed in its {stage} stage")
        self.stage = stage


def refresh(
    lake: Lakehouse,
    target: Target,
    *,
    limits: RiskLimits = DEFAULT_LIMITS,
    date_match: DateMatch = "hour",
    incremental: bool = False,
    stages: Collection[str] = STAGES,
) -> dict[str, DataFrame]:
    """Merge Bronze into Silver, rebuild the star schema and marts, and publish them to ``target``.

    Each stage reads the stored output of earlier stages, and the first failure ends the run. All
    stages are idempotent, so a failed run can simply be retried. Pass ``stages`` to run a subset,
    for example to schedule one task per stage. Returns the published tables.

    With ``incremental``, Silver and the star schema load only the Bronze rows that no earlier
    incremental run has processed. The marts are always rebuilt because distinct counts are not
    additive. The star schema is also rebuilt when dates are matched by day, because a new hour
    affects every event on that day.
    """
    published: dict[str, DataFrame] = {}
    stage_tasks = {
        "silver": lambda: merge_bronze(lake, limits),
        "star": lambda: write_star(lake, lake.silver.read(), date_match, by_day=True),
        "marts": lambda: write_marts(lake),
        "publish": lambda: published.update(publish(lake, target)),
    }
    if incremental:
        stage_tasks["silver"] = lambda: merge_new_bronze(lake, limits)
    if incremental and date_match == "hour":
        stage_tasks["star"] = lambda: catch_up_star(lake)
    for stage in sorted(stages, key=STAGES.index):
        log.info("starting the %s stage", stage)
        try:
            with scratch_scope():
                stage_tasks[stage]()
        except Exception as error:
            raise StageFailed(stage) from error
    return published
