"""CLI entry point: ``python -m smeltery --help``."""

import sys

from smeltery.cli import main

if __name__ == "__main__":
    sys.exit(main())
