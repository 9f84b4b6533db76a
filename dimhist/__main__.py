"""CLI entry point for ``python -m dimhist`` and ``spark-submit``."""

import sys

from dimhist.cli import main

if __name__ == "__main__":
    sys.exit(main())
