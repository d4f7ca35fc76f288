"""DuckDB statements of what jobs return, over the input tables registered as
views under their table names.  Each ``<job>.sql`` file in this folder states
the result of the job of that name; the test suite compares the two."""

from __future__ import annotations

from importlib import resources


def job_statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` beside the job modules."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
