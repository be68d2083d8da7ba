"""Entry point for ``python -m product_signals`` and ``spark-submit``."""

import sys

from product_signals.cli import main

if __name__ == "__main__":
    sys.exit(main())
