"""The reports restated in plain DuckDB SQL, with no regard for scale. The tests compare the two.

`<module>/<report>.sql` states the report of that name. `shared/` holds relations that several of them
use. `{{name}}` in a file stands for the statement in another.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def names() -> list[str]:
    """The reports that have a statement."""
    return [name for name in _SQL_FILES if get_report_module(name) != "shared"]


def get_report_module(name: str) -> str:
    """The module of `candlewick.queries` that holds the report `name`."""
    return _SQL_FILES[name].parent.name


def read_statement(name: str) -> str:
    """One self-contained statement over views that are named after the dataset's tables."""
    text = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_statement(match[1])}\n)", text
    )
