"""CLI entry point for ``python -m lodgehouse`` and ``spark-submit``."""

import sys

from lodgehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
