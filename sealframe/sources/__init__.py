"""Batch and streaming input readers, and fault-tolerant table writes."""
