"""Load test the full refresh on synthetic data of any size."""

import logging
import time
from datetime import datetime, timedelta

from tillhouse.plans.refresh import Refresh
from tillhouse.sources import generators
from tillhouse.sources.lake import Lake

# Start of the day after the synthetic date range ends.
AS_OF = datetime.combine(
    generators.DEFAULT_PERIOD[1] + timedelta(days=1), datetime.min.time()
)

log = logging.getLogger(__name__)


def run_load_test(
    lake: Lake,
    source: str,
    n_clients: int,
    n_purchases: int,
    seed: int = generators.DEFAULT_SEED,
) -> dict[str, float]:
    """Overwrite the delivery in `source` with synthetic files and refresh the lake from it.

    Returns each stage's duration in seconds and their `total`. The first stage failure aborts the run and propagates.
    """
    start_time = time.monotonic()
    generators.write_delivery(lake.spark, source, n_clients, n_purchases, seed)
    durations = {"generate": time.monotonic() - start_time} | Refresh(
        source, lake, AS_OF
    ).run()
    log.info("the load test took %.2f s", sum(durations.values()))
    return durations | {"total": sum(durations.values())}
