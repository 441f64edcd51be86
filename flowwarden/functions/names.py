"""Helpers for column names taken from input data, such as file headers and JSON keys."""

from collections.abc import Collection, Sequence


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def disambiguate_names(
    names: Sequence[str], preferred: Collection[str] = ()
) -> list[str]:
    """Suffix names that collide under Spark's case-insensitive resolution; ``preferred`` names take priority."""
    seen: set[str] = set()
    renamed = {}
    for name in sorted(names, key=lambda name: name not in preferred):
        candidate = name
        while not candidate or candidate.lower() in seen:
            candidate += "_"
        seen.add(candidate.lower())
        renamed[name] = candidate
    return [renamed[name] for name in names]
