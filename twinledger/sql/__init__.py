"""Reference SQL for the named jobs, written independently of the DataFrame code.

Each file states in plain SQL (DuckDB dialect, tables registered as views under their names)
what one job returns; the tests run both and compare.  A line ``-- include: NAME`` pastes the
common table expressions of ``NAME.sql``, so derived jobs reuse the comparison's definition.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql(line.split(": ", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
