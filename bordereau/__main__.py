"""CLI entry point for ``python -m bordereau``."""

import sys

from bordereau.cli import main

sys.exit(main())
