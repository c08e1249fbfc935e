"""Entry point for ``python -m breachlens`` and ``spark-submit``."""

import sys

from breachlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
