"""Entry point for ``python -m reefwright`` and for spark-submit."""

import sys

from reefwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
