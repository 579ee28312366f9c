"""DataFrame -> DataFrame steps of the reports.

Each function takes and returns DataFrames and composes with
``df.transform``. Raw exports are string columns; the ``typed_*`` steps add
exact decimal columns, the report steps aggregate once per key.
"""
