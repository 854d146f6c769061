"""Baseline traffic and delay models for alert thresholds and capacity planning.

Each model is fitted on counts that Spark aggregates from the Silver layer, so only that initial scan scales with
traffic volume.
"""
