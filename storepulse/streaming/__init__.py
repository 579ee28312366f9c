"""Structured Streaming versions of the reports.

Export files landing in a folder are picked up by the file source, which
records processed files in its checkpoint: a stop and restart neither loses
nor repeats a file, and a file landing again under the same name is not
read again. Flight batches stream through a stateful aggregation whose
state is exact sums.
"""
