"""CLI entry point for ``python -m macrotide`` and ``spark-submit``."""

from macrotide.cli import main

raise SystemExit(main())
