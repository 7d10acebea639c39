"""Reference SQL, one file per job, stating in DuckDB's dialect what the job returns over the
raw tables registered as views under their own names. Tests compare each job with its file."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
