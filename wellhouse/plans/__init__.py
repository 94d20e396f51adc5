"""Jobs: each reads the raw inputs under a base folder, applies operators,
writes its targets when it has any, and returns the resulting DataFrame.

Every job has the signature ``job(spark, base_dir, **parameters)``.
"""

from importlib import resources as _resources


def reference_sql(name: str) -> str:
    """Plain SQL stating what the job ``name`` returns, for checking the job
    against an independent engine over the same input tables."""
    return _resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _resources.files(__name__).iterdir() if p.name.endswith(".sql"))
