"""Reference SQL for jobs whose result plain SQL can state, one file per job.

Each file is DuckDB SQL over the input tables registered as views under
their own names; the tests compare each job with its file."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
