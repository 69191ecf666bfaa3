"""Entry point for ``python -m demandgrid`` and ``spark-submit``."""

import sys

from demandgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
