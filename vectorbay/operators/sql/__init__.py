"""Reference SQL for jobs whose result plain SQL can state, used to test them.

Each file computes what the job of the same purpose returns, over the
tables registered as views under their own names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return f.read()
