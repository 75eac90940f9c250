"""Entry point for ``python -m cleanmart`` and ``spark-submit``."""

import sys

from cleanmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
