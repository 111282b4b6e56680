"""Entry point for ``python -m navflow`` and ``spark-submit``."""

import sys

from navflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
