"""Reference SQL (DuckDB dialect) for checking the plans, kept beside them as ``.sql`` files.

A file may include another as a subquery with a ``__NAME__`` placeholder, where NAME is the
upper-case stem of the included file. Each query reads the raw tables under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent
_PLACEHOLDER = re.compile(r"__([A-Z_]+)__")


def load(name: str) -> str:
    """The complete SQL text of ``<name>.sql`` with every include expanded."""
    text = (FOLDER / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: load(m.group(1).lower()), text)
