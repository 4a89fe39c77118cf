"""Reference SQL statements, in DuckDB's dialect, that define the expected results for testing the Spark jobs.

Each is stored in a ``sql`` directory next to the code it describes. A ``-- uses: a, b`` line declares dependencies,
making ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names(*search_dirs: Path) -> set[str]:
    return set(_find_sql_files(search_dirs))


def statement(name: str, *search_dirs: Path) -> str:
    """Return the named statement and its dependencies as one query, searching the package and ``search_dirs``."""
    files = _find_sql_files(search_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for dependency in (
                ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
            ):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _find_sql_files(search_dirs: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (_PACKAGE, *search_dirs)
        for path in directory.rglob("*.sql")
    }
