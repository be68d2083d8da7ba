"""Run a corpus job from the command line: ``python -m product_signals.llm <job> --data <folder>``."""

import sys

from product_signals.cli import main
from product_signals.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
