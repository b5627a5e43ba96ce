"""CLI entry point. Run with ``python -m gradyield`` or pass this file to spark-submit."""

import sys

from gradyield.cli import main

sys.exit(main())
