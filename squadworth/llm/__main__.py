"""Command line: ``python -m squadworth.llm JOB CORPUS_DIR [OUTPUT_DIR] [options]``."""

from squadworth.__main__ import main
from squadworth.catalog import discover_jobs
from squadworth.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
