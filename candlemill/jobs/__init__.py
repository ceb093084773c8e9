"""Scheduler entry points. Each job takes locations, writes its outputs and can be rerun."""
