"""CLI entry point for ``python -m popstrata`` and ``spark-submit``."""

import sys

from popstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
