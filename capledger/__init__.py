"""capledger: turn capital-budget reports into tidy Spark tables.

The package reads the raw forms a city's capital budget arrives in -- text
extracted from printed program reports, print-layout spreadsheet cells and
exported map layers -- and rebuilds them as project-year tables with Spark
DataFrame operations only.

Subpackages:

* ``sources``   -- declared-schema readers and writers (parquet, CSV, GeoJSON).
* ``functions`` -- ``Column -> Column`` helpers (text cleanup, amounts, keys, geometry).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ordered scans,
  checked joins, ordered aggregates, versioning, graph components).
* ``plans``     -- the end-to-end jobs and reports built from those blocks.
* ``streaming`` -- Structured Streaming variants of the incremental jobs.
"""

import functools

__all__ = ["sources", "functions", "operators", "plans", "streaming", "code_version"]


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the library's source files: stored outputs built by other code are rebuilt, not reused."""
    import hashlib
    from pathlib import Path

    root = Path(__file__).parent
    h = hashlib.sha256()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
            h.update(str(path.relative_to(root)).encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:16]
