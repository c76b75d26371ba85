"""Result SQL (DuckDB dialect) stating what each job returns, used to test the jobs."""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent


def result_sql(name: str, folder: Path = HERE) -> str:
    """Text of ``<name>.sql`` in ``folder``; ``<<other>>`` in it stands for the result of another file of this folder."""
    text = (folder / f"{name}.sql").read_text()
    return re.sub(r"<<(\w+)>>", lambda m: f"(\n{result_sql(m[1])})", text)
