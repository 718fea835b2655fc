"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file here is a query over the tables registered as views
under their own names (game_frames, matches, match_players, ...). The tests
compare the Spark jobs of the same name with them.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Every reference statement, keyed by the job it states."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
