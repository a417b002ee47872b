"""Reference SQL texts that state what some jobs return, for checking them in another engine.

Each ``<name>.sql`` beside this module is plain SQL over views named after the
tables; ``load(name)`` returns its text.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
