"""DuckDB statements that state the expected result of the ready-made queries.

Each ``sql/<query>.sql`` file computes, over the workload's tables registered
as views under their own names, exactly what the query of the same name in
``plans.standard`` (or ``streaming.jobs``) returns. Queries whose result is not
fully determined (random samples, new ids and times, any-survivor dedup) have
no statement; they are tested against properties instead.
"""

from __future__ import annotations

from importlib import resources


def expected_queries() -> dict[str, str]:
    """Map query name -> DuckDB SQL."""
    folder = resources.files("tablesmith.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
