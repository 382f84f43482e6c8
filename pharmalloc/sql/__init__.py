"""Reference SQL for the deterministic jobs, one file per job, over views named after the stored tables.

Each statement restates what its job computes in plain SQL (window-based
current rows, joins and aggregates), so a second engine can check the Spark
plans independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
