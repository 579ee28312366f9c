"""DuckDB SQL stating what each table report returns, one file per report.

The files read views named after the tables (``store_apps``,
``app_reviews``, ``export_lines``, ``flight_stats``). DuckDB divides
decimals as doubles, so means are rounded in HUGEINT arithmetic, and flight
ratios divide two exactly representable scaled integers once.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def report_sql() -> dict[str, str]:
    """Name -> SQL text of every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
