"""Entry point for ``python -m tastetrail`` and ``spark-submit``."""

import sys

from tastetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
