"""Entry point for `python -m ledgerhouse` and spark-submit."""

import sys

from ledgerhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
