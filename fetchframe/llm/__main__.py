"""CLI entry point for the corpus jobs: ``python -m fetchframe.llm <job> <inputs> [options]``."""

from fetchframe.cli import discover_jobs, main
from fetchframe.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
