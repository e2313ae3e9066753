"""Reference SQL queries that define the expected output of the jobs.

The queries live in the ``sql`` folder of each job's package and run on DuckDB over the exported
tables. They share no code with the jobs, and the tests compare the results of the two. A directive
such as ``-- with mart/mart_sales`` includes another file as a CTE.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"^-- with (\w+/(\w+))$", re.MULTILINE)


def load_job_statement(job: Callable) -> str | None:
    """Load a job's reference SQL, or return None if the job has no exact SQL equivalent."""
    path = f"{job.__module__.split('.')[1]}/{job.__name__}"
    return load_statement(path) if _resolve_sql_file(path).is_file() else None


def load_statement(path: str) -> str:
    """Load the statement at a path such as ``sales/top_products`` and resolve its includes."""
    return resolve_includes(_resolve_sql_file(path).read_text("utf-8"))


def resolve_includes(sql: str) -> str:
    """Prepend a CTE to ``sql`` for each of its include directives."""
    ctes = [
        f"{name} AS (\n{load_statement(path)})"
        for path, name in _INCLUDE_PATTERN.findall(sql)
    ]
    if not ctes:
        return sql
    body, has_with_clause = re.subn(
        r"^WITH (?:RECURSIVE )?", ", ", sql, count=1, flags=re.MULTILINE
    )
    keyword = (
        "WITH RECURSIVE" if has_with_clause and "WITH RECURSIVE" in sql else "WITH"
    )
    return f"{keyword} {', '.join(ctes)}\n{body}"


def _resolve_sql_file(path: str) -> Traversable:
    package, name = path.split("/")
    return files(f"stallbook.{package}") / "sql" / f"{name}.sql"
