"""Reference queries in DuckDB SQL, used to validate the results of the Spark code.

Each package stores them in its ``sql`` directory, one file per query. A query references raw tables or other queries
by name. The macros ``$strip(c)``, ``$title(c)`` and ``$time(c)`` expand to shared text and timestamp expressions.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SPACE = r"[\x09-\x0d\x1c-\x1f\x{85}\pZ]"
_STRIP = rf"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}ªº"
_RULES = {
    "strip": _STRIP,
    "title": (
        f"CASE WHEN @ IS NOT NULL THEN coalesce(array_to_string(list_transform("
        f"regexp_extract_all({_STRIP}, '[{_CASED}]+|[^{_CASED}]+'), "
        f"lambda run: upper(run[1]) || lower(run[2:])), ''), '') END"
    ),
    "time": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND @ >= '0001' "
        r"THEN try_strptime(@, '%Y-%m-%d %H:%M:%S') END"
    ),
}


class SqlSpecs:
    """A registry of the SQL files in the library's packages and in packages under ``extra_roots``."""

    def __init__(self, extra_roots: Iterable[Path] = ()):
        files = [
            path
            for root in [Path(__file__).parent, *extra_roots]
            for path in root.glob("*/sql/*.sql")
        ]
        self._texts = {path.stem: path.read_text("utf-8") for path in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement over the raw tables, with dependencies as CTEs and macros expanded."""
        ctes = ",\n".join(
            f"{step} AS (\n{self._texts[step]})" for step in self._steps(name)
        )
        expanded = re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda match: _RULES[match[1]].replace("@", match[2]),
            ctes,
        )
        return f"WITH {expanded}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        """Return the names of the query and its transitive dependencies in topological order."""
        dependencies = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        step
                        for dependency in dependencies
                        for step in self._steps(dependency)
                    ),
                    name,
                ]
            )
        )
