"""Individual job steps that can be run in isolation on full tables to inspect their output."""
