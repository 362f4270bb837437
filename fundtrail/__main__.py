"""Entry point for ``python -m fundtrail`` and ``spark-submit``."""

import sys

from fundtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
