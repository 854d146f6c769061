"""Scheduler entry points that process landed data through Bronze, Silver and Gold."""

from tillstream.config import DedupStrategy
from tillstream.lake import Lake
from tillstream.streaming import bronze, gold, silver
from tillstream.streaming.flows import run_flows
from tillstream.streaming.progress import BatchProgress


def run_all_layers(lake: Lake) -> list[BatchProgress]:
    """Run Bronze, Silver and Gold incrementally, in order. Nothing is appended if there is no new input."""
    unthrottled_lake = lake.with_settings(max_files_per_trigger=0)
    return run_flows(
        unthrottled_lake, bronze.flows(unthrottled_lake)
    ) + run_derived_layers(lake)


def run_derived_layers(lake: Lake, rebuilding: bool = False) -> list[BatchProgress]:
    """Run Silver and then Gold.

    Each processes its new input as one batch, so the result does not depend on how the input is split into files.
    For the same reason, a lake's first Silver run deduplicates by first delivery unless another strategy is configured.
    """
    lake = lake.with_settings(
        max_files_per_trigger=0,
        silver_dedup=silver.resolve_dedup_method(lake, DedupStrategy.FIRST_DELIVERY),
    )
    return run_flows(lake, silver.flows(lake, rebuilding=rebuilding)) + run_flows(
        lake, [gold.flow(lake)]
    )
