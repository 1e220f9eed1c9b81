"""The command line: ``python -m panelcast.llm JOB --data-dir FOLDER [--save-result FOLDER]``."""

from panelcast.cli import discover_jobs, main
from panelcast.llm import queries

main(jobs=discover_jobs(queries))
