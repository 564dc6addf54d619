"""What some jobs return with their default arguments, in plain DuckDB SQL for the tests."""

from importlib.resources import files


def load_job_sql(job: str) -> str:
    """The statement in ``sql/`` that is named after the job."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")
