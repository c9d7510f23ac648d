"""Reference SQL queries for the jobs that have a plain SQL equivalent."""

from importlib import import_module

from wakeline.jobs.registry import all_jobs

JOBS = all_jobs()


def _get_reference_sql(job):
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}
