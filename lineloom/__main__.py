"""Entry point for ``python -m lineloom`` and spark-submit."""

import sys

from lineloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
