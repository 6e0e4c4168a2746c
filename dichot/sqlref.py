"""DuckDB reference SQL for jobs whose result plain SQL can state.

A job's reference SQL is the file ``<job>.sql`` beside the module that
implements it. It states, over views named like the tables, what the job of
the same name returns; tests run both and compare, and the files are handy
for checking a deployment by hand.
"""

from __future__ import annotations

import os

PACKAGE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    out = {}
    for folder, _, files in os.walk(PACKAGE):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return dict(sorted(out.items()))
