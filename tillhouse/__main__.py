"""Entry point for `python -m tillhouse` and for spark-submit."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
