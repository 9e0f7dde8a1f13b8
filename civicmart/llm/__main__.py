"""Run a corpus job from the command line: ``python -m civicmart.llm JOB DATA_DIR [options]``."""

from civicmart.cli import discover_jobs, main
from civicmart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
