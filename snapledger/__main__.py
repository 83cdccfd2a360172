"""Entry point for ``python -m snapledger`` and ``spark-submit``."""

import sys

from snapledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
