"""CLI entry point for the corpus jobs: ``python -m tallyforge.llm <job> [options]``."""

from tallyforge.cli import get_module_jobs, main
from tallyforge.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
