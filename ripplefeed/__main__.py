"""Entry point for `python -m ripplefeed` and for spark-submit."""

import sys

from ripplefeed.cli import main

if __name__ == "__main__":
    sys.exit(main())
