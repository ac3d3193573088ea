"""Run a text job from the command line: ``python -m tallyhouse.llm <job> <source>``."""

import sys

from tallyhouse.cli import collect_jobs, main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=collect_jobs(jobs)))
