"""Entry point for ``python -m claimforge`` and ``spark-submit``."""

import sys

from claimforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
