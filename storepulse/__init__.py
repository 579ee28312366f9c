"""storepulse: app-catalogue, user-review and flight-punctuality reports on Spark.

The library turns raw CSV exports (or tables holding their fields as text)
into typed DataFrames and sorted text reports. Every step is a plain
DataFrame transform built from Spark's own functions, so Catalyst plans the
whole job: filters and projections reach the scan, aggregations run partial
before the shuffle, and nothing passes row by row through Python.

Sub-packages:

* ``functions`` - column expressions: trimming, exact number parsing and
  rounding, CSV field counting and parsing, text rendering.
* ``sources``   - readers for the tables and for folders of export files,
  and the text report sink.
* ``operators`` - DataFrame -> DataFrame steps: pricing, reviews,
  sentiment, flights, export-line routing and mergeable summaries.
* ``plans``     - end-to-end jobs that take paths: reports over tables,
  folder-to-text jobs, staging and stored summaries merged by day.
* ``streaming`` - Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
